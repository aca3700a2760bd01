"""The command line runs a job and writes its result."""

from __future__ import annotations

import inspect
import os

import pytest

from conftest import folder, spark_rows
from gleaner import cli
from gleaner.plans import contact_jobs as J
from gleaner.sources.config import Tables
from gleaner.sources.ledger import read_ledger_lines


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("dated_search_contacts", "page_ingest", "crawl_reach_from_seeds", "stream_new_contacts"):
        assert name in out


def test_runs_a_job_and_appends_to_a_ledger(spark, scratch):
    out, ledger = os.path.join(scratch, "out"), os.path.join(scratch, "ledger")
    Tables(spark, folder("sf0.01")).contact_ledger.select("line").write.text(ledger)
    args = ["run", "dated_search_contacts", "--tables", folder("sf0.01"), "--as-of", "2024-01-15", "--ledger", ledger]
    assert cli.main(args + ["--out", out]) == 0
    want = spark_rows(J.dated_search_contacts(spark, folder("sf0.01")))
    assert spark_rows(spark.read.parquet(out)) == want
    lines = Tables(spark, folder("sf0.01")).contact_ledger.count()
    assert read_ledger_lines(spark, ledger).count() == lines + sum(want.values())
    assert cli.main(args + ["--out", out + "2"]) == 0
    assert spark.read.parquet(out + "2").count() == 0


def test_a_job_without_a_ledger_refuses_one(scratch):
    with pytest.raises(SystemExit):
        cli.main(["run", "page_links_report", "--tables", folder("sf0.001"), "--out", scratch, "--ledger", scratch])


LEDGER_JOBS = sorted(name for name, fn in cli.jobs().items() if "ledger" in inspect.signature(fn).parameters)


@pytest.mark.parametrize("job", LEDGER_JOBS)
def test_no_address_is_appended_twice(spark, scratch, job):
    ledger = os.path.join(scratch, "ledger")
    args = ["run", job, "--tables", folder("sf0.001"), "--ledger", ledger]
    assert cli.main(args) == 0
    lines = [r.line for r in read_ledger_lines(spark, ledger).collect()]
    assert len(lines) == len(set(lines))
    assert cli.main(args) == 0
    assert sorted(r.line for r in read_ledger_lines(spark, ledger).collect()) == sorted(lines)


def test_site_and_days_back(spark, scratch):
    site, out = Tables(spark, folder("sf0.01")).main_site("paged_search"), os.path.join(scratch, "out")
    args = ["run", "site_contacts_by_config", "--tables", folder("sf0.01"), "--out", out]
    assert cli.main([*args, "--site-id", str(site.site_id), "--as-of", "2024-01-17", "--days-back", "2"]) == 0
    want = spark_rows(J.paged_search_contacts(spark, folder("sf0.01")).select("email"))
    assert spark_rows(spark.read.parquet(out)) == want
    assert want


def test_a_place_to_write_to_is_needed():
    with pytest.raises(SystemExit):
        cli.main(["run", "page_ingest", "--tables", folder("odd")])
