import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import queries
from callscope.llm.sharding import (
    assign_shards,
    find_files_in_range,
    hilbert_index,
    write_shards,
)
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import (
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("count", [0, 400])
def test_shards_are_balanced_contiguous_hilbert_ranges_under_skew(
    spark, tmp_path, configure, count
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(24)
    rows = [
        (
            100 + n,
            generate_text(rng, n % 70),
            rng.choice(["aa", "bb", None]),
            f"s{n % 9}",
        )
        for n in range(count)
    ]
    rows += [
        (900 + n, "a hot copy", "aa", "s0") for n in range(count // 2)
    ] + with_edge_case_rows([])
    assignments = queries.shard_assignment(
        spark, write_tables(tmp_path, documents=rows)
    ).toArrow()
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_rows
    ]
    assert rows_of(
        assignments, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)

    positions = rows_of(assignments, "shard", "slot", "curve_index")
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in positions:
        slots_by_shard[shard].append(slot)
    assert slots_by_shard.keys() <= set(range(16)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(16)]) <= 1
    assert [row[2] for row in positions] == sorted(row[2] for row in positions)


def test_balances_shards_by_weight_instead_of_row_count(spark):
    df = with_conflicting_columns(
        spark.range(2_000).selectExpr("id", "nullif(id, 7) AS bytes", "'old' AS shard")
    )
    sharded_df = assign_shards(df, ["bytes"], 5, weight=F.col("bytes"))
    assert sharded_df.columns == [
        *df.drop("shard").columns,
        "curve_index",
        "shard",
        "slot",
    ]
    bytes_by_shard = Counter(dict(sharded_df.groupBy("shard").sum("bytes").collect()))
    assert len(bytes_by_shard) == 5 and np.ptp(list(bytes_by_shard.values())) < 4_000


def test_range_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(6_000).selectExpr(
        "pow(pmod(hash(id, 1), 1000), 3) AS skewed",
        "timestamp_seconds(pmod(hash(id, 2), 1000) * 3600) AS at",
    )
    write_shards(
        assign_shards(df, ["skewed", "at"], 32), str(tmp_path), ["skewed", "at"]
    )
    time_range = (F.timestamp_seconds(F.lit(0)), F.timestamp_seconds(F.lit(180_000)))
    for column, bounds in {"skewed": (0, 50**3), "at": time_range}.items():
        files = [
            row.file
            for row in find_files_in_range(
                spark, str(tmp_path), **{column: bounds}
            ).collect()
        ]
        predicate = F.col(column).between(*bounds)
        assert len(files) <= 12
        assert (
            spark.read.parquet(*files).filter(predicate).count()
            == df.filter(predicate).count()
            > 0
        )
