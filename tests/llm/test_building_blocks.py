import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from landfall.llm.batches import apply_in_chunks, ngram_hashes
from landfall.llm.columns import exclusive_prefix_sums
from landfall.llm.components import connected_components
from landfall.llm.grouped import with_group_aggregates, with_running_aggregates
from tests.compare import assert_rows


def test_prefix_sums_span_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 128, 129, 1000)]
    actual = spark.createDataFrame(
        [(values,) for values in arrays], "own array<int>"
    ).select(exclusive_prefix_sums(F.col("own")))
    assert_rows(actual, [([0, *accumulate(values)][:-1],) for values in arrays])


def test_running_aggregates_span_partitions_of_large_group(spark, many_blocks):
    df = spark.range(900).selectExpr("id", "IF(id % 10 = 0, NULL, 'large') AS key")
    actual = with_running_aggregates(
        df, ["key"], [F.desc("id")], {"sum": (F.sum, "id"), "min": (F.min, "id")}
    )

    def get_preceding_ids(n):
        return [m for m in range(n + 1, 900) if (m % 10 == 0) == (n % 10 == 0)]

    assert_rows(
        actual.drop("key"),
        [
            (
                n,
                sum(get_preceding_ids(n)) or None,
                min(get_preceding_ids(n), default=None),
            )
            for n in range(900)
        ],
    )


def test_group_aggregates_combine_all_partial_aggregates(spark):
    df = spark.range(50).selectExpr("id", "least(id, 1) AS key")
    actual = with_group_aggregates(
        df, "key", "id", {"n": (F.sum, F.lit(1)), "top": (F.max, "id")}, F.col("n") > 1
    )
    assert_rows(actual, [(1, n, 49, 49) for n in range(1, 50)])


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [*zip(chain, chain[1:]), *((200, n) for n in range(100, 130)), (300, 300)]
    actual = connected_components(
        spark.createDataFrame(edges + edges[:3], "a bigint, b bigint")
    )
    assert_rows(
        actual,
        [(n, 0) for n in range(1, 12)] + [(n, 100) for n in [*range(101, 130), 200]],
    )


def test_chunking_preserves_row_boundaries_and_order():
    texts = pa.array(["ab", None, "cdefgh", "", "i", "j"])
    chunk_sizes = []
    assert (
        apply_in_chunks(lambda chunk: chunk_sizes.append(len(chunk)) or chunk, texts, 4)
        == texts
    )
    assert chunk_sizes == [3, 3]


def test_ngram_hashes_depend_only_on_words():
    row_indices, hashes = ngram_hashes(
        pa.array(["a b c", None, " \ta\x0bb\r\n", "b", "b c"])[:], 2
    )
    assert row_indices.tolist() == [0, 0, 2, 3, 4]
    assert hashes[0] == hashes[2] and len(np.unique(hashes)) == 4
