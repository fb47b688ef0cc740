"""A file-backed fake document database, implemented with Spark's Python data source API. No server is required.

It reproduces the connector behaviour that the library depends on: overwrite mode drops the collection before any
row is computed, ``_id`` must be unique, documents have a size limit, and field filters are pushed down to the store.
"""

import json
import sys
import uuid
from functools import reduce
from operator import getitem
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    In,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DocumentStore(DataSource):
    """Data source with the options ``root`` (a directory), ``database``, ``collection`` and ``maxDocumentBytes``."""

    @classmethod
    def name(cls) -> str:
        return "document_store"

    def reader(self, schema) -> DataSourceReader:
        return _DocumentStoreReader(self._file(), schema.names)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite or not self._file().exists():
            self._file().write_text("[]")
        return _DocumentStoreWriter(
            self._file(), int(self.options.get("maxDocumentBytes", 16 << 20))
        )

    def _file(self) -> Path:
        return Path(
            self.options["root"],
            f"{self.options['database']}.{self.options['collection']}.json",
        )


def requests(root: Path) -> dict[str, list]:
    """Return the ``_id`` values fetched by each read request so far."""
    return {file.name: json.loads(file.read_text()) for file in root.glob("request-*")}


class _DocumentStoreReader(DataSourceReader):
    def __init__(self, file: Path, fields: list[str]):
        self.file = file
        self.fields = fields
        self.conditions = []

    def pushFilters(self, filters):
        for predicate in filters:
            if isinstance(predicate, (EqualTo, In)):
                values = (
                    predicate.value if isinstance(predicate, In) else [predicate.value]
                )
                self.conditions.append((predicate.attribute, values))
            else:
                yield predicate

    def read(self, partition):
        matches = [
            document
            for document in (
                json.loads(self.file.read_text()) if self.file.exists() else []
            )
            if all(
                reduce(getitem, path, document) in values
                for path, values in self.conditions
            )
        ]
        self.file.with_name(f"request-{uuid.uuid4().hex}").write_text(
            json.dumps([doc["_id"] for doc in matches])
        )
        return (tuple(map(document.get, self.fields)) for document in matches)


class _InsertCommitMessage(WriterCommitMessage):
    def __init__(self, documents: list[dict]):
        self.documents = documents


class _DocumentStoreWriter(DataSourceWriter):
    def __init__(self, file: Path, max_bytes: int):
        self.file, self.max_bytes = file, max_bytes

    def write(self, rows) -> _InsertCommitMessage:
        documents = [row.asDict(recursive=True) for row in rows]
        if any(len(json.dumps(document)) > self.max_bytes for document in documents):
            raise ValueError("document too large")
        return _InsertCommitMessage(documents)

    def commit(self, messages) -> None:
        documents = json.loads(self.file.read_text()) + [
            doc for message in messages for doc in message.documents
        ]
        if len({json.dumps(document["_id"]) for document in documents}) < len(
            documents
        ):
            raise ValueError("duplicate key")
        self.file.write_text(json.dumps(documents))
