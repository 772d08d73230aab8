"""A plain-Python Murmur3 (x86, 32-bit) in the variant whose tail bytes are
mixed one at a time as sign-extended blocks, for checking hashed features."""

C1, C2, M = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & M


def _mix_k1(k1):
    return (_rotl((k1 * C1) & M, 15) * C2) & M


def _mix_h1(h1, k1):
    h1 = _rotl(h1 ^ k1, 13)
    return (h1 * 5 + 0xE6546B64) & M


def hash_bytes(data: bytes, seed: int = 42) -> int:
    h1 = seed & M
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[aligned:]:
        signed = b - 256 if b > 127 else b
        h1 = _mix_h1(h1, _mix_k1(signed & M))
    h1 ^= len(data)
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & M
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & M
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 & 0x80000000 else h1


def feature(token: str, buckets: int = 1 << 20) -> int:
    return hash_bytes(token.encode("utf-8")) % buckets
