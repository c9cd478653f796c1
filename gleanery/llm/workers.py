"""Broadcast vocabularies and cache them once per Python worker."""

import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from gleanery.errors import DefinitionError


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise DefinitionError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class WorkerCachedResource:
    """A resource that each worker builds from a vocabulary file and caches across tasks.

    The file's bytes are broadcast, so executors do not need a local copy. The broadcast size
    depends only on the vocabulary.
    """

    def __init__(
        self, spark: SparkSession, path: str, factory: Callable[[bytes], object]
    ):
        with open(path, "rb") as file:
            self._shared = spark.sparkContext.broadcast({"content": file.read()})
        self._build = factory

    def get(self):
        """Return this worker's cached resource, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]
