"""Reading folders of raw text: line numbers are exact across many input splits."""

from __future__ import annotations

import os
import random

from kudos.sources.lines import read_text_lines


def test_line_numbers_across_splits(spark, scratch):
    rng = random.Random(9)
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        lines = []
        for i in range(4000 + f * 500):
            lines.append("" if rng.random() < 0.02 else f"{f},{i}," + "x" * rng.randint(0, 60))
        name = f"part-{f}.csv"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        for n, text in enumerate(lines, start=1):
            expected[(name, n)] = text
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
