"""A minimal ONNX stub for a pretrained model that does one embedding lookup per token."""

import json
from pathlib import Path

import numpy as np

_FLOAT, _INT64 = 1, 7


def write_lookup_model(
    folder: Path, embeddings: dict[str, list[float]], **config
) -> str:
    """Write a model folder and return its path. Unknown tokens map to a zero vector."""
    matrix = np.pad(np.array(list(embeddings.values()), np.float32), ((1, 0), (0, 0)))
    vocabulary = {token: index for index, token in enumerate(["[UNK]", *embeddings])}
    tokenizer = {
        "model": {"type": "WordLevel", "vocab": vocabulary, "unk_token": "[UNK]"},
        "pre_tokenizer": {"type": "Whitespace"},
    }
    (folder / "model.onnx").write_bytes(_build_lookup_graph(matrix))
    (folder / "tokenizer.json").write_text(json.dumps(tokenizer))
    (folder / "config.json").write_text(json.dumps(config))
    return str(folder)


def _build_lookup_graph(matrix: np.ndarray) -> bytes:
    """Serialise a model with one Gather node. Field numbers follow the ``onnx.proto`` schema."""
    node = [(1, b"table"), (1, b"input_ids"), (2, b"output"), (4, b"Gather")]
    shape = [(1, size) for size in matrix.shape]
    initializer = [*shape, (2, _FLOAT), (8, b"table"), (9, matrix.tobytes())]
    input_info = [(1, b"input_ids"), (2, [(1, [(1, _INT64)])])]
    output_info = [(1, b"output"), (2, [(1, [(1, _FLOAT)])])]
    graph = [
        (1, node),
        (2, b"lookup"),
        (5, initializer),
        (11, input_info),
        (12, output_info),
    ]
    return _encode_protobuf([(1, 8), (7, graph), (8, [(2, 17)])])


def _encode_protobuf(message: list) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""
    result = b""
    for field_number, value in message:
        if isinstance(value, int):
            result += _encode_varint(8 * field_number) + _encode_varint(value)
        else:
            payload = _encode_protobuf(value) if isinstance(value, list) else value
            result += (
                _encode_varint(8 * field_number + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return result


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
