"""Test that a task that fails mid-write is retried and produces the same output files as a run without failures."""

import base64
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

from pyspark import TaskContext

from wordspan.llm import files, token_shards, warc
from wordspan.llm.vocabulary import load_vocabulary


def fail_first_task_attempts(monkeypatch, writer_module) -> None:
    """Patch ``writer_module`` so that each task's first attempt fails after writing a partial file."""

    @contextmanager
    def flaky_new_file(directory: str, name: str):
        with files.new_file(directory, name) as stream:
            task_context = TaskContext.get()
            if task_context and task_context.attemptNumber() == 0:
                stream.write(b"unfinished")
                raise OSError("A failure made up for the test.")
            yield stream

    monkeypatch.setattr(writer_module, "new_file", flaky_new_file)


def contents(directory: Path, pattern: str) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in directory.glob(pattern)}


def test_write_warc_recovers_from_task_failure(spark, tmp_path, monkeypatch):
    pages = spark.range(60, numPartitions=3).selectExpr(
        "id AS page_id", "'' AS url", "string(id % 40) AS html"
    )
    date = datetime(2024, 3, 1, tzinfo=timezone.utc)
    warc.write_warc(pages, str(tmp_path / "calm"), compress=False, date=date)
    fail_first_task_attempts(monkeypatch, warc)
    warc.write_warc(pages, str(tmp_path / "lost"), compress=False, date=date)

    assert list(contents(tmp_path / "lost", "_part-*").values()) == [b"unfinished"] * 3
    assert contents(tmp_path / "lost", "part-*") == contents(
        tmp_path / "calm", "part-*"
    )
    assert warc.read_warc(spark, str(tmp_path / "lost")).count() == 60


def test_write_token_shards_recovers_from_task_failure(spark, tmp_path, monkeypatch):
    ranks_file = tmp_path / "bytes.tiktoken"
    ranks_file.write_bytes(
        b"\n".join(b"%b %d" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    documents = spark.range(60).selectExpr(
        "id AS doc_id", "repeat(string(id), 5) AS text"
    )
    options = {
        "vocabulary": load_vocabulary(str(ranks_file)),
        "sequence_length": 16,
        "shard_sequences": 8,
    }
    token_shards.write_token_shards(documents, str(tmp_path / "calm"), **options)
    fail_first_task_attempts(monkeypatch, token_shards)
    layout = token_shards.write_token_shards(
        documents, str(tmp_path / "lost"), **options
    )

    assert len(contents(tmp_path / "lost", "_shard-*")) == layout.shards > 1
    assert contents(tmp_path / "lost", "shard-*") == contents(
        tmp_path / "calm", "shard-*"
    )
    assert (
        token_shards.read_token_shards(spark, str(tmp_path / "lost")).count()
        == layout.sequences
    )
