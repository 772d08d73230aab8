"""Records as topic messages: Avro binary encoding in schema-registry framing.

A message is a zero byte, the schema's id as four bytes, and one record. Encoding is made of
built-in expressions. Decoding has to follow the bytes one by one, so it runs in Python on
Arrow batches.

Both take their types from a Spark schema of longs, ints, strings, arrays and structs. A
nullable value is a union of null and the value, in this order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructType

from postpulse.functions.bind import let

SCHEMA_ID = 1

#: Avro name, bits and Arrow type of the plain types.
PLAIN = {LongType: ("long", 64, pa.int64()), IntegerType: ("int", 32, pa.int32()), StringType: ("string", None, pa.string())}


def avro_schema(kind: DataType, name: str, nullable: bool = False) -> Any:
    """The Avro schema of a type, to register for a topic once ``json.dumps`` has written it."""
    if isinstance(kind, StructType):
        fields = [{"name": f.name, "type": avro_schema(f.dataType, f"{name}_{f.name}", f.nullable)} for f in kind.fields]
        own: Any = {"type": "record", "name": name, "fields": fields}
    elif isinstance(kind, ArrayType):
        own = {"type": "array", "items": avro_schema(kind.elementType, f"{name}_item", kind.containsNull)}
    else:
        own = PLAIN[type(kind)][0]
    return ["null", own] if nullable else own


def _number_hex(value: Column, bits: int = 64) -> Column:
    """A whole number in groups of seven bits, lowest first; all but the last have the eighth bit set."""
    def groups(folded: Column) -> Column:
        parts = []
        for shift in range(0, bits, 7):
            rest = F.shiftrightunsigned(folded, shift)
            more = F.shiftrightunsigned(folded, shift + 7) != 0 if shift + 7 < bits else F.lit(False)
            byte = F.lpad(F.hex(rest.bitwiseAND(F.lit(127)) + F.when(more, 128).otherwise(0)), 2, "0")
            parts.append(F.when(rest != 0, byte) if shift else byte)
        return F.concat_ws("", *parts)

    # The sign becomes the lowest bit, so that numbers near zero are short.
    number = value.cast("long")
    return F.when(number.isNotNull(), let(F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63)), groups))


def _record_hex(value: Column, kind: DataType, nullable: bool = False) -> Column:
    """The encoded value in hexadecimal digits; null where a null stands that the schema forbids."""
    if isinstance(kind, StructType):
        own = F.concat(*[_record_hex(value[f.name], f.dataType, f.nullable) for f in kind.fields])
    elif isinstance(kind, ArrayType):
        def block(items: Column) -> Column:
            filled = F.concat(_number_hex(F.size(items), 35), F.array_join(items, ""), F.lit("00"))
            return F.when(F.size(items) == 0, "00").when(~F.exists(items, lambda i: i.isNull()), filled)

        items = F.transform(value, lambda i: _record_hex(i, kind.elementType, kind.containsNull))
        own = F.when(value.isNotNull(), let(items, block))
    elif isinstance(kind, StringType):
        own = F.concat(_number_hex(F.octet_length(value), 35), F.hex(value))
    else:
        own = _number_hex(value, PLAIN[type(kind)][1])
    return F.when(value.isNull(), "00").otherwise(F.concat(F.lit("02"), own)) if nullable else own


def encode_message(record: Column, schema: StructType, schema_id: int = SCHEMA_ID) -> Column:
    """The record as a message, or null if it has a null where ``schema`` allows none."""
    return F.unhex(F.concat(F.lit(f"00{schema_id:08X}"), _record_hex(record, schema)))


Reader = Callable[[bytes, int], tuple[Any, int]]


def _read_number(data: bytes, at: int) -> tuple[int, int]:
    folded = shift = 0
    while True:
        byte = data[at]
        folded |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            break
    if folded >> 64:
        raise ValueError("number of more than 64 bits")
    return (folded >> 1) ^ -(folded & 1), at


def _reader(kind: DataType, nullable: bool = False) -> Reader:
    """A function that reads one value at a position and returns it with the position after it."""
    if nullable:
        present = _reader(kind)

        def read(data: bytes, at: int) -> tuple[Any, int]:
            branch, at = _read_number(data, at)
            if branch not in (0, 1):
                raise ValueError("unknown branch of a union")
            return present(data, at) if branch else (None, at)
    elif isinstance(kind, StructType):
        fields = [(f.name, _reader(f.dataType, f.nullable)) for f in kind.fields]

        def read(data: bytes, at: int) -> tuple[Any, int]:
            record = {}
            for name, field in fields:
                record[name], at = field(data, at)
            return record, at
    elif isinstance(kind, ArrayType):
        item = _reader(kind.elementType, kind.containsNull)

        def read(data: bytes, at: int) -> tuple[Any, int]:
            items: list[Any] = []
            while True:
                count, at = _read_number(data, at)
                if count == 0:
                    return items, at
                if count < 0:  # The block's size in bytes follows.
                    size, at = _read_number(data, at)
                    end = at + size
                for _ in range(abs(count)):
                    value, at = item(data, at)
                    items.append(value)
                if count < 0 and at != end:
                    raise ValueError("block of another size than it says")
    elif isinstance(kind, StringType):
        def read(data: bytes, at: int) -> tuple[Any, int]:
            size, at = _read_number(data, at)
            if not 0 <= size <= len(data) - at:
                raise ValueError("text longer than the message")
            return data[at:at + size].decode(), at + size
    else:
        limit = 1 << PLAIN[type(kind)][1] - 1

        def read(data: bytes, at: int) -> tuple[Any, int]:
            number, at = _read_number(data, at)
            if not -limit <= number < limit:
                raise ValueError("number out of range")
            return number, at
    return read


def _arrow_type(kind: DataType) -> pa.DataType:
    if isinstance(kind, StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind.fields])
    return pa.list_(_arrow_type(kind.elementType)) if isinstance(kind, ArrayType) else PLAIN[type(kind)][2]


def decode_message(value: Column, schema: StructType) -> Column:
    """The message's record, or null unless it is a zero byte, a schema id and exactly one whole record."""
    read, arrow_type = _reader(schema), _arrow_type(schema)

    def record(data: bytes | None) -> dict | None:
        if data is None or len(data) < 5 or data[0]:
            return None
        try:
            found, end = read(data, 5)
        except (IndexError, ValueError):
            return None
        return found if end == len(data) else None

    @F.arrow_udf(schema.simpleString())
    def records(values: pa.Array) -> pa.Array:
        return pa.array([record(data) for data in values.to_pylist()], arrow_type)

    return records(value)
