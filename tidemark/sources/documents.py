"""Pages of binary documents, through a caller-supplied page extractor.

Documents are read with Spark's ``binaryFile`` source, one row per file, and
``mapInPandas`` hands each file's bytes to ``extractor``, which returns the
document's page texts in order (``None`` for a page with no text layer).
The extractor is the only per-file Python; everything after it works on the
``(doc, page_no, text)`` table like any other page table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = "doc string, page_no int, text string"


def read_document_pages(spark: SparkSession, path: str,
                        extractor: Callable[[bytes], list[str | None]],
                        file_glob: str = "*") -> DataFrame:
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(path)
             .select(F.element_at(F.split("path", "/"), -1).alias("doc"), "content"))

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, numbers, texts = [], [], []
            for doc, content in zip(batch["doc"], batch["content"]):
                for i, text in enumerate(extractor(bytes(content))):
                    docs.append(doc)
                    numbers.append(i)
                    texts.append(text)
            yield pd.DataFrame({"doc": docs, "page_no": pd.Series(numbers, dtype="int32"),
                                "text": texts})

    return files.mapInPandas(pages, PAGE_SCHEMA)
