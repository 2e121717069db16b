"""Low-level reference TFRecord writer and reader that shares no code with the package under test."""

import struct
from functools import cache


@cache
def _crc_table_entry(byte):
    for _ in range(8):
        byte = (byte >> 1) ^ (0x82F63B78 if byte & 1 else 0)
    return byte


def crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc = (crc >> 8) ^ _crc_table_entry((crc ^ byte) & 0xFF)
    return crc ^ 0xFFFFFFFF


def masked_checksum(data):
    crc = crc32c(data)
    return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def varint(number):
    number &= (1 << 64) - 1
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + varint(number >> 7)
    )


def field(number, payload):
    return varint(number << 3 | 2) + varint(len(payload)) + payload


def integers(values, packed=True):
    if packed:
        return field(3, field(1, b"".join(map(varint, values))))
    return field(3, b"".join(b"\x08" + varint(value) for value in values))


def floats(values, packed=True):
    if packed:
        return field(2, field(1, struct.pack(f"<{len(values)}f", *values)))
    return field(2, b"".join(b"\x0d" + struct.pack("<f", value) for value in values))


def encode_payload(*named_features):
    entries = (
        field(1, field(1, name.encode()) + field(2, feature))
        for name, feature in named_features
    )
    return field(1, b"".join(entries))


def encode_record(payload):
    length = struct.pack("<Q", len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def example(label, indices, values, packed=True):
    return encode_record(
        encode_payload(
            ("value", floats(values, packed)),
            ("label", integers([label], packed)),
            ("index", integers(indices, packed)),
        )
    )


def read(content):
    """Parse a file's bytes and return ([(record status, label, indices, values)], file status)."""
    records = []
    remaining = memoryview(content or b"")
    while len(remaining) >= 12:
        if masked_checksum(remaining[:8]) != remaining[8:12]:
            return records, "bad_length"
        end = 12 + struct.unpack("<Q", remaining[:8])[0]
        if len(remaining) < end + 4:
            break
        if masked_checksum(remaining[12:end]) != remaining[end : end + 4]:
            records.append(("bad_checksum", None, None, None))
        else:
            try:
                records.append(("decoded", *_decode_example(bytes(remaining[12:end]))))
            except (IndexError, KeyError, ValueError, struct.error):
                records.append(("undecodable", None, None, None))
        remaining = remaining[end + 4 :]
    return records, "cut" if len(remaining) else "clean"


def _decode_example(payload):
    features_by_name = {}
    for features in _get_field_payloads(payload, 1):
        for entry in _get_field_payloads(features, 1):
            typed_values = [
                _decode_values(kind, data)
                for feature in _get_field_payloads(entry, 2)
                for kind, _, data in _iter_fields(feature)
            ]
            features_by_name[b"".join(_get_field_payloads(entry, 1)[-1:])] = dict(
                typed_values[-1:]
            )
    labels = features_by_name.get(b"label", {}).get(3, [])
    label = labels[0] if len(labels) == 1 else None
    return (
        label,
        features_by_name.get(b"index", {}).get(3, []),
        features_by_name.get(b"value", {}).get(2, []),
    )


def _decode_values(kind, data):
    raw = b"".join(value for number, _, value in _iter_fields(data) if number == 1)
    if kind == 2:
        return kind, [value for (value,) in struct.iter_unpack("<f", raw)]
    numbers, offset = [], 0
    while kind == 3 and offset < len(raw):
        number, offset = _read_varint(raw, offset)
        numbers.append(number - (number >> 63 << 64))
    return kind, numbers


def _get_field_payloads(data, field_number):
    return [
        value
        for number, wire_type, value in _iter_fields(data)
        if (number, wire_type) == (field_number, 2)
    ]


def _iter_fields(data):
    offset = 0
    while offset < len(data):
        tag, start = _read_varint(data, offset)
        if tag & 7 == 0:
            offset = _read_varint(data, start)[1]
        elif tag & 7 == 2:
            size, start = _read_varint(data, start)
            offset = start + size
        else:
            offset = start + {1: 8, 5: 4}[tag & 7]
        if offset > len(data) or tag < 8:
            raise ValueError("not a message")
        yield tag >> 3, tag & 7, data[start:offset]


def _read_varint(data, offset):
    number = 0
    for k in range(10):
        number |= (data[offset + k] & 127) << 7 * k
        if data[offset + k] < 128:
            return number, offset + k + 1
    raise ValueError("varint too long")
