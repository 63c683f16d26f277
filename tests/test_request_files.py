"""Request text files as numbered lines, also when a file is read in many splits."""

from __future__ import annotations

import os
import random

import pytest

from commitpulse.sources.request_files import read_request_files

FILES = {
    "b.jsonl": "one\ntwo\r\nthree\rfour\n\n  five \t\n",
    "a b+%41.jsonl": "no break at the end\n  not\x0ba\x85break\x0c\n\r\nlast",
    "empty.jsonl": "",
    "break.jsonl": "\n",
    "Über.jsonl": "\r\r\n\n",
}
EXPECTED = {
    "b.jsonl": ["one", "two", "three", "four", "", "  five \t"],
    "a b+%41.jsonl": ["no break at the end", "  not\x0ba\x85break\x0c", "", "last"],
    "break.jsonl": [""],
    "Über.jsonl": ["", "", ""],
}


def write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(text.encode())


def check(rows, expected):
    found = sorted((r.line_id, r.file_name, r.line_no, r.line) for r in rows)
    assert [r[1:] for r in found] == [(name, n, line) for name in sorted(expected) for n, line in enumerate(expected[name], 1)]
    assert len({r[0] for r in found}) == len(found)


def test_line_breaks_names_and_blank_lines(spark, workdir):
    write(workdir, FILES)
    check(read_request_files(spark, workdir).collect(), EXPECTED)
    check(read_request_files(spark, f"{workdir}/b.jsonl").collect(), {"b.jsonl": EXPECTED["b.jsonl"]})


def test_escaped_names(spark, workdir):
    write(workdir, {"%5Fa%2Fb.jsonl": "x"})
    assert [r.file_name for r in read_request_files(spark, workdir, escaped_names=True).collect()] == ["_a/b.jsonl"]


@pytest.mark.parametrize("split_bytes", ["37", "1000"])
def test_files_of_many_splits(spark, workdir, split_bytes):
    draw = random.Random(3)
    expected, files = {}, {}
    for name in ("x.jsonl", "y.jsonl", "z.jsonl"):
        lines = ["é" * draw.randint(0, 60) + str(i) for i in range(400)]
        expected[name] = lines
        files[name] = "".join(line + draw.choice(["\n", "\r\n", "\r"]) for line in lines)
    write(workdir, files)
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "0"}
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        check(read_request_files(spark, workdir).collect(), expected)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
