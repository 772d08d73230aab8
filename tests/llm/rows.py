"""Small made-up documents with the odd cases every operation must take."""

PROSE = " ".join(f"word{i} runs{i} past{i} the{i} old{i} mill{i} by{i} town{i}" for i in range(12)) + "."
#: id, text, and two columns whose names operations also use for themselves.
DOCUMENTS = [
    (1, PROSE, "a", 1), (2, PROSE, "b", 2), (2, PROSE, "b", 2), (3, PROSE.replace(" ", "  "), "c", 3),
    (4, PROSE.replace("word5", "ward5"), "d", 4), (5, None, "e", 5), (6, "", "f", 6), (7, " \t\n", "g", 7),
    (8, "One.", None, None), (None, "No id here.", "h", 8), (9, PROSE + "\nAll rights reserved.", "i", 9),
    (10, "Menu | Home | News | Shop | About | Help\n" * 12, "j", 10), (11, "é ñ ß 日本 \U0001F600 <|endoftext|> a  b\n\n c ", "k", 11),
    (12, " ".join(f"t{i * i % 7919}" for i in range(30000)), "l", 12), (13, "again and again and again " * 40, "m", 13),
]
SCHEMA = "doc_id long, text string, digest string, shard int"

