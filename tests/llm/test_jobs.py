"""Tests for behavior shared by all corpus jobs."""

import pyarrow as pa
import pytest

from gleanery import cli
from gleanery.llm import jobs
from tests.llm.support import write_table
from tests.support.compare import collect_rows

TEXT_JOBS = [
    jobs.byte_pair_round_trip,
    jobs.document_languages,
    jobs.license_notices,
    jobs.near_duplicate_groups,
    jobs.page_texts,
    jobs.stored_token_ids,
]


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_invalid_utf8_is_read_as_replacement_character(spark, tmp_path, job):
    def run_job(name: str, text: bytes):
        (data_dir := tmp_path / name).mkdir()
        texts = pa.array([text]).view(pa.string())
        write_table(data_dir, "documents", doc_id=[1], text=texts, lang=["en"])
        return collect_rows(
            job(
                spark, write_table(data_dir, "pages", page_id=[1], url=[""], html=texts)
            )
        )

    # The first input is synthetic text with a deliberately invalid UTF-8 byte.
    assert run_job("broken", b"caf\xe9 cc by") == run_job(
        "mended", "caf\ufffd cc by".encode()
    )


def test_cli_lists_one_job_per_operator(capsys):
    cli.main(["list"], [jobs])
    assert len(capsys.readouterr().out.splitlines()) == 10
