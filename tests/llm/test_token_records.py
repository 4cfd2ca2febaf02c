import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from freshjoin.llm.token_records import CorruptRecordError, Record
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_unique_text, to_string_array

EOS_TOKEN_ID = 7
ROWS = [
    *[
        (None, "no id"),
        (-(2**62), "lowest"),
        (-1, "a tie"),
        (-1, "b tie"),
        (-1, "b tie"),
    ],
    *enumerate(
        [*EDGE_CASE_TEXTS, *(generate_unique_text(seed, 20) for seed in range(30))]
    ),
    *[(2**62, "long " * 200_000), (2**62 + 1, "highest")],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("records") / "100% odd name"


@pytest.fixture(scope="module")
def expected(byte_pairs):
    """Return the expected `(start, doc_id, ids)` tuple for each record."""
    encoded = byte_pairs.encode_texts(
        to_string_array(*(text for _, text in ROWS))
    ).to_pylist()
    starts = accumulate((len(ids) + 1 for ids in encoded), initial=0)
    return [
        (start, row[0], [*ids, EOS_TOKEN_ID])
        for row, ids, start in zip(ROWS, encoded, starts)
    ]


def test_read_rejects_corrupted_or_truncated_records():
    frame = Record(5, np.array([1, 70_000], "<u4")).framed()
    assert Record.read(pa.BufferReader(frame)).ids.tolist() == [1, 70_000]
    for offset in range(len(frame)):
        # Corrupt the record by flipping a bit or truncating at this offset.
        flipped = frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
        for corrupted in (flipped, frame[:offset]):
            with pytest.raises(CorruptRecordError):
                Record.read(pa.BufferReader(corrupted))
