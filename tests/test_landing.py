"""Landing pages of made-up runs, with stops in between."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from ludoscope.sources.landing import land_pages

LENGTHS = {1: 7, 2: 3, 3: 1}  # pages per run; run 4 fails at its third page


def service(log: Path, stop_at: tuple[int, int] | None = None):
    """A made-up service that notes each request; at ``stop_at`` (run, page) the fetch breaks down."""
    def connect(run):
        run_id = int(run["run_id"].iloc[0])

        def send(page, query):
            if (run_id, page) == stop_at:
                raise RuntimeError("stopped")
            with open(log / str(run_id), "a") as out:
                out.write(f"{page}\n")
            if run_id == 4 and page == 3:
                return 403, None
            more = "more" if page < LENGTHS.get(run_id, 9) else None
            return 200, json.dumps({"results": [{"id": page}] * run_id, "next": more})
        return send
    return connect


def pages(landed):
    return sorted((r["run_id"], r["page"], r["records"], r["is_last"]) for r in landed.collect())


def test_stopped_fetch_goes_on_after_the_last_landed_page(spark, tmp_path, caplog):
    runs = spark.createDataFrame([(n,) for n in (1, 2, 3, 4)], "run_id bigint")
    expected = [(r, p, r, p == n) for r, n in LENGTHS.items() for p in range(1, n + 1)] + \
        [(4, 1, 4, False), (4, 2, 4, False)]
    logs = []
    for name in ("first", "again", "after"):
        logs.append(tmp_path / name)
        logs[-1].mkdir()
    root = str(tmp_path / "landed")
    with pytest.raises(Exception, match="stopped"):
        land_pages(runs, service(logs[0], stop_at=(1, 5)), root, pages_per_step=2)
    assert pages(land_pages(runs, service(logs[1]), root, pages_per_step=2)) == sorted(expected)
    assert "[4]" in caplog.text
    # Two steps had landed: only run 1 was still open.
    assert {f.name: f.read_text().split() for f in logs[1].iterdir()} == {"1": ["5", "6", "7"]}
    assert pages(land_pages(runs, service(logs[2]), root)) == sorted(expected)
    assert not list(logs[2].iterdir())


def test_stop_while_files_appear_leaves_no_gap_or_repeat(spark, tmp_path):
    runs = spark.createDataFrame([(n,) for n in (1, 2, 3)], "run_id bigint").repartition(3, "run_id")
    log, root = tmp_path / "log", tmp_path / "landed"
    log.mkdir()
    whole = pages(land_pages(runs, service(log), str(root), pages_per_step=3))
    # As if stopped in the middle of the last commit: only some files of it are there.
    last = max(root.glob("step=*"), key=lambda f: f.stat().st_mtime)
    half = tmp_path / "half"
    for f in root.glob("step=*/*.parquet"):
        if f.parent != last:
            (half / f.parent.name).mkdir(parents=True, exist_ok=True)
            (half / f.parent.name / f.name).write_bytes(f.read_bytes())
    left = half / last.name / "_temporary" / "0"
    left.mkdir(parents=True)
    for f in last.glob("*.parquet"):
        (left / f.name).write_bytes(f.read_bytes())
    assert pages(land_pages(runs, service(log), str(half), pages_per_step=3)) == whole


def test_no_runs(spark, tmp_path):
    assert pages(land_pages(spark.createDataFrame([], "run_id bigint"), service(tmp_path), str(tmp_path / "x"))) == []
