"""Sorting into a folder that holds an earlier run's output, on records made up for the test."""

from __future__ import annotations

from alignsort.plans.deliveries import overwrite_sorted_output, read_sorted_output

HEADER = "@SQ\tSN:c1\tLN:1000"


def record(name: str, pos: object) -> str:
    return f"{name}\t0\tc1\t{pos}\t60\t5M"


def test_no_line_of_an_earlier_run_is_left(spark, work_dir):
    def run(files: dict[int, list[str]]) -> dict[int, list[str]]:
        rows = [(f, k, line) for f, lines in files.items() for k, line in enumerate([HEADER, *lines])]
        overwrite_sorted_output(spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string"), f"{work_dir}/out")
        found = sorted(map(tuple, read_sorted_output(spark, f"{work_dir}/out").collect()))
        return {f: [line for g, _, line in found if g == f] for f, _, _ in found}

    a, b, c = record("a", 9), record("b", 5), record("c", 7)
    assert run({1: [a, b, c], 2: [a, c], 3: [b], 4: [a, b]}) == {1: [b, c, a], 2: [c, a], 3: [b], 4: [b, a]}
    # File 1 shrinks, 2 keeps only its header, 3 becomes invalid, 4 is not part of the run and 5 is new.
    assert run({1: [c], 2: [], 3: [record("x", "bad")], 5: [a]}) == {1: [c], 4: [b, a], 5: [a]}
    assert run({2: [b]}) == {1: [c], 2: [b], 4: [b, a], 5: [a]}
