"""Tests for run audits: readers reject a run corrupted after publication, and the audit locates the corruption.

All feeds and corruptions are synthetic.
"""

import json
import shutil

import pytest
from feedmill.plans.ingest.run_audit import audit_run, verify_published_run
from tests.support import brute_force

# Corruptions of the largest players CSV part file, each with the audit checks expected to fail.
CORRUPTIONS = {
    "emptied": (lambda content: b"", {"rows", "bytes"}),
    "cut within its last record": (lambda content: content[:-4], {"bytes"}),
    "written twice": (lambda content: content * 2, {"rows", "bytes"}),
    "two records run together": (
        lambda content: b"  ".join(content[:-2].rsplit(b"\r\n", 1)) + b"\r\n",
        {"rows"},
    ),
}


def get_failed_audit_checks(run):
    return {
        (check.output, check.measure)
        for check in audit_run(run).collect()
        if not check.holds
    }


def test_full_run_passes_all_audit_checks(spark, tables):
    checks = verify_published_run(spark, tables.folder).collect()
    assert len(checks) == 12 and all(check.holds for check in checks)
    row_counts = {
        check.output: check.found for check in checks if check.measure == "rows"
    }
    assert row_counts["clubs"] == len(list(brute_force.export_clubs_csv(tables)))
    assert row_counts["players"] == len(list(brute_force.export_players_csv(tables)))
    assert row_counts["dlq_errors"] == len(
        list(brute_force.quarantine_dead_letters(tables))
    )
