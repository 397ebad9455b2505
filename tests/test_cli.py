"""Tests for the command-line interface."""

import shutil

import pytest

from frontage.cli import main
from frontage.jobs import JOBS


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def places(awkward_dir, store) -> list[str]:
    return ["--input", awkward_dir, "--store", store.root]


def test_jobs_lists_all_jobs_with_descriptions(command):
    descriptions = dict(
        line.split(maxsplit=1)
        for line in command("jobs").splitlines()
        if line.startswith(" ")
    )
    assert list(descriptions) == list(JOBS)


def test_stopped_run_resumes_unless_abandoned(command, places, store):
    first_stage_args = ["run", *places, "--stop-before", "business_types"]
    assert command(*first_stage_args) == "ran: categories\n"
    assert command(*first_stage_args) == "ran:\n"
    command("abandon", "--store", store.root)
    assert command(*first_stage_args) == "ran: categories\n"


@pytest.mark.parametrize("name", ["load_tract_areas", "success_label_counts"])
def test_job_writes_results_to_store(command, places, store, name):
    command("job", name, *places)
    assert store.read(f"results/{name}").count() > 0


def test_raw_table_job_rejects_warehouse_option(command, places):
    with pytest.raises(SystemExit, match="reads raw tables only"):
        command("job", "nearest_station", *places, "--warehouse", "store")


def test_ingest_reads_file_and_reports_bad_header(command, store, tmp_path):
    (tmp_path / "drop.csv").write_text("id,cost\n1,2\n")
    assert "bad_header" in command(
        "ingest", str(tmp_path / "drop.csv"), "--store", store.root
    )


def test_stream_processes_available_files_and_terminates(
    command, places, awkward_dir, store, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/property_listings.parquet", tmp_path / "inbox")
    command("stream", "current_listings", *places, "--inbox", str(tmp_path / "inbox"))
    assert "previous_price" in command(
        "show", "current_listings", "--store", store.root
    )
