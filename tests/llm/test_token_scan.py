"""Document lengths in flat token files that the test writes itself."""

import random

import numpy as np
import pytest

from emporia.llm.token_scan import document_token_counts


@pytest.fixture
def split_bytes(spark):
    """Let Spark cut files into splits of the given size."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, str(size))
    spark.conf.set(name, before)


@pytest.mark.parametrize("width, block, highest", [(4, 500, 60_000), (2, 600, 60_000), (4, 100_000, 60_000), (2, 700, 12)])
def test_counts_and_places(spark, tmp_path, split_bytes, width, block, highest):
    split_bytes(block * width + 1)
    rng = random.Random(width)
    expected = []
    for file in range(4):
        lengths = [rng.choice([0, 1, 3, 20, 90]) for _ in range(rng.randrange(1, 60))]
        stream, start = [], 0
        for k, length in enumerate(lengths):
            expected.append((f"part-{file}", k, start, length))
            stream += [rng.randrange(3, highest) for _ in range(length)] + [2]
            start += length + 1
        if file % 2:
            stream += [2000 + 256 * 2] * 5
            expected.append((f"part-{file}", len(lengths), start, 5))
        (tmp_path / f"part-{file}").write_bytes(np.array(stream, f"<u{width}").tobytes())
    (tmp_path / "part-9").write_bytes(b"")
    found = document_token_counts(spark, str(tmp_path), 2, width)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("end_id", [0x0A0A, 0xBBEF])
def test_tokens_that_look_like_line_feeds_or_a_byte_order_mark(spark, tmp_path, split_bytes, end_id):
    split_bytes(1201)
    tokens = [0xBBEF, 0x0ABF, 0x0A0A, 0x0A0A, 0x000A, 7, 0x0A00, 0xBBEF, 0x0A0A, 0x0ABF, 0x000A, 0x0A0A] * 100
    expected, start = [], 0
    for at, token in enumerate([*tokens, end_id]):
        if token == end_id and (at < len(tokens) or start < at):
            expected.append(("part", len(expected), start, at - start))
            start = at + 1
    (tmp_path / "part").write_bytes(np.array(tokens, "<u2").tobytes())
    assert sorted(tuple(r) for r in document_token_counts(spark, str(tmp_path), end_id, 2).collect()) == expected


def test_one_file_is_read_by_many_tasks(spark, tmp_path, split_bytes):
    tokens = np.random.default_rng(1).integers(0, 50_000, 1_000_000).astype("<u2")
    (tmp_path / "part").write_bytes(tokens.tobytes())
    split_bytes(100_000)
    assert spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions() >= 20
    ends = np.flatnonzero(tokens == 3)
    starts = [0, *(ends + 1)]
    found = document_token_counts(spark, str(tmp_path), 3, 2).orderBy("document").collect()
    assert [(r.start, r.n_tokens) for r in found] == [(a, b - a) for a, b in zip(starts, [*ends, len(tokens)]) if a < len(tokens)]


def test_broken_file(spark, tmp_path):
    (tmp_path / "part").write_bytes(b"12345")
    with pytest.raises(Exception, match="ends within a token"):
        document_token_counts(spark, str(tmp_path), 2).collect()
