"""Silver and Gold from a folder of entity tables: planned lazily, or materialised once.

``layers`` plans everything from the raw tables on each call. ``gold_layers``
writes Silver, the dimensions and the facts, each when something asks for it, once
per input version into the session's shared checkpoint folder, so the reports that
follow scan compact tables instead of deriving them again. Reports that need no
surrogate keys read results that are stored without them. An input version comes from
the listing of the tables' files, so a report on unchanged files reads no raw rows.
Every build writes into a folder of its own and is published by one row after its
last table, so two sessions that build at once do not disturb each other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.domain import DIMENSIONS, ENTITIES
from gradeflow.operators import cleaning
from gradeflow.operators.keys import with_stored_place
from gradeflow.operators.quality import FAILED_RULES
from gradeflow.operators.star import (FACT_RESULT_COLUMNS, RESULT_COLUMNS, Star, build_star, dim_test, dimension,
                                      enriched_tests, fact_results_with_lineage, fact_test_results, result_rows)
from gradeflow.plans import storage
from gradeflow.sources.tables import read_entities, read_entity, read_optional, table_path

# Larger files are hashed row by row.
HASHED_FILE_BYTES = 128 << 20
# Rows lie in no order that would make them small by itself.
COMPRESSION = "zstd"


@dataclass
class Layers:
    """Raw entity tables and the Silver and Gold plans derived from them.

    Nothing runs until an action; each property is planned once per object.
    """

    spark: SparkSession
    raw: dict[str, DataFrame]

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return {e: cleaning.silver_entity(df, e) for e, df in self.raw.items()}

    @cached_property
    def star(self) -> Star:
        return build_star(self.silver)

    @property
    def fact(self) -> DataFrame:
        return self.star.fact_test_results

    def dim(self, name: str) -> DataFrame:
        return self.star.dims[name]


def layers(spark: SparkSession, source_dir: str, entities=ENTITIES) -> Layers:
    return Layers(spark, read_entities(spark, source_dir, entities))


class TablesOnDemand(Mapping):
    """Tables by name, each read when first asked for."""

    def __init__(self, names: Iterable[str], read: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._read = cache(read)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class StoredLayers:
    """Silver and Gold read back from finished builds; each layer is built when first used."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def _read(self, path: str) -> DataFrame:
        if path not in self._tables:
            self._tables[path] = self.spark.read.parquet(path)
        return self._tables[path]

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_entities(self.spark, self.source_dir, ENTITIES)

    @cached_property
    def version(self) -> str:
        return f"{code_version()}-{input_version(self.spark, self.source_dir)}"

    @cached_property
    def dimensions_root(self) -> str:
        return build_once(self.spark, f"dimensions/{self.version}",
                          lambda root: write_dimensions(self.spark, self.silver, root))

    @cached_property
    def facts_root(self) -> str:
        return build_once(self.spark, f"facts/{self.version}",
                          lambda root: write_facts(self.silver, self.dims, root))

    @cached_property
    def keyed_results_root(self) -> str:
        return build_once(self.spark, f"keyed_results/{self.version}",
                          lambda root: write_keyed_results(self.fact_tests, self.dims, root))

    @cached_property
    def silver(self) -> Mapping[str, DataFrame]:
        """Each entity is cleaned and stored on its own, so a check of small ones leaves the tests alone."""
        return TablesOnDemand(ENTITIES, lambda e: self._read(f"{self.silver_folder(e)}/silver/{e}"))

    def silver_folder(self, entity: str) -> str:
        return build_once(self.spark, f"silver/{self.version}/{entity}",
                          lambda root: write_silver(self.spark, {entity: self.raw[entity]}, root))

    @property
    def silver_root(self) -> str:
        """Where the largest entity's finished build lies."""
        return self.silver_folder("tests")

    @cached_property
    def star(self) -> Star:
        return Star(self.dims, self.fact_tests, self._read(f"{self.keyed_results_root}/gold/fact_results_lineage"))

    def failing_results(self, failing: DataFrame) -> DataFrame:
        """Failing rows of ``fact_tests`` as rows of the result fact; only their keys are looked up."""
        return failing_results(failing, self.dims)

    @cached_property
    def results_root(self) -> str:
        return build_once(self.spark, f"results/{self.version}", lambda root: write_results(self.silver, root))

    @property
    def results(self) -> DataFrame:
        """The rows of fact_test_results without surrogate keys; written from Silver without a shuffle."""
        return self._read(f"{self.results_root}/gold/results")

    @property
    def fact(self) -> DataFrame:
        return self.star.fact_test_results

    @property
    def fact_tests(self) -> DataFrame:
        return self._read(f"{self.facts_root}/gold/fact_tests")

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {t: self.dim(t) for t in [t for _, t, _ in DIMENSIONS] + ["dim_test"]}

    def dim(self, name: str) -> DataFrame:
        return self._read(f"{self.dimensions_root}/gold/{name}")


def code_version() -> str:
    """A fingerprint of this package's source, so a changed library never reuses an old build.

    The source is found as a package resource, which also works from a zip file.
    """
    digest = hashlib.sha1()

    def add(folder: Traversable, name: str) -> None:
        for item in sorted(folder.iterdir(), key=lambda i: i.name):
            if item.is_dir():
                add(item, f"{name}/{item.name}")
            elif item.name.endswith(".py"):
                digest.update(f"{name}/{item.name}".encode())
                digest.update(item.read_bytes())

    add(resources.files("gradeflow"), "gradeflow")
    return digest.hexdigest()[:12]


def input_version(spark: SparkSession, source_dir: str, entities=ENTITIES) -> str:
    """A fingerprint of the tables' files: their paths, lengths and modification times.

    Some stores keep no times. Only tables that lie there are read: their files
    are hashed as they are, or row by row if one is too large to be held whole.
    """
    def files(entity: str) -> DataFrame:
        return spark.read.format("binaryFile").load(table_path(source_dir, entity))

    listing = reduce(DataFrame.unionAll, [files(e).select(F.lit(e).alias("entity"), "path", "length", "modificationTime")
                                          for e in entities])
    tables = listing.groupBy("entity").agg(
        _fingerprint(*listing.columns), F.max("length").alias("largest"),
        F.min(F.unix_millis("modificationTime")).alias("oldest")).orderBy("entity").collect()
    untimed = [files(t["entity"]).select("path", "content") if t["largest"] <= HASHED_FILE_BYTES
               else read_entity(spark, source_dir, t["entity"]) for t in tables if t["oldest"] <= 0]
    prints = [t["print"] for t in tables]
    if untimed:
        hashes = [df.select(F.xxhash64(*df.columns).alias("row")) for df in untimed]
        prints.append(reduce(DataFrame.unionAll, hashes).agg(_fingerprint("row")).first()["print"])
    return hashlib.sha1("-".join(prints).encode()).hexdigest()


def _fingerprint(*columns: str) -> Column:
    """Aggregate: a fingerprint of all rows, whatever their order."""
    row = F.xxhash64(*columns)
    return F.concat_ws("-", F.hex(F.bit_xor(row)), F.hex(F.sum(F.shiftright(row, 24))), F.count(F.lit(1))).alias("print")


def build_once(spark: SparkSession, name: str, build: Callable[[str], object]) -> str:
    """The folder of the finished build called ``name``; builds it if there is none.

    A build that stops midway is never published, and the next call builds anew
    elsewhere. Of builds that finish side by side, all sessions use the first.
    """
    base = f"{storage.shared_dir(spark)}/gradeflow/{name}"
    finished = read_optional(spark, f"{base}/_published")
    if finished is None:
        root = f"{base}/{uuid.uuid4().hex}"
        build(root)
        storage.append_rows(spark, [(root, storage.utc_now())], "root string, at timestamp_ntz", f"{base}/_published")
        finished = spark.read.parquet(f"{base}/_published")
    return finished.orderBy("at", "root").first()["root"]


def write_silver(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the Silver entity tables under ``<root>/silver`` and read them back."""
    out = {}
    for e, df in raw.items():
        path = f"{root}/silver/{e}"
        cleaning.silver_entity(df, e, df.count()).select(*cleaning.entity_columns(e, df)) \
            .write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        out[e] = spark.read.parquet(path)
    return out


def _put(df: DataFrame, root: str, name: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{root}/gold/{name}")
    return df.sparkSession.read.parquet(f"{root}/gold/{name}")


def write_results(silver: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the result rows without surrogate keys under ``<root>/gold``, and read them back."""
    rows = result_rows(silver["tests"], silver["test_details"], silver["grading_groups"])
    return _put(rows.select(*RESULT_COLUMNS), root, "results")


def write_dimensions(spark: SparkSession, silver: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the five dimensions under ``<root>/gold`` and read them back."""
    dims = {t: _put(dimension(silver[e], e, k), root, t) for e, t, k in DIMENSIONS}
    return dims | {"dim_test": _put(dim_test(silver["test_details"]), root, "dim_test")}


def write_facts(silver: Mapping[str, DataFrame], dims: dict[str, DataFrame], root: str) -> DataFrame:
    """Write ``fact_tests`` under ``<root>/gold`` and read it back.

    Tests are joined to their details
    once and stored; their places in those files number them without a shuffle.
    """
    unkeyed = _put(enriched_tests(silver["tests"], silver["test_details"], dims["dim_grading_group"]), root,
                   "unnumbered_tests")
    return _put(with_stored_place(unkeyed, "fact_test_key"), root, "fact_tests")


def write_keyed_results(facts: DataFrame, dims: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the result fact with its rows' lineage under ``<root>/gold`` and read it back."""
    return _put(fact_results_with_lineage(facts, dims, rows=facts.count()), root, "fact_results_lineage")


def failing_results(failing: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Failing rows of ``fact_tests`` as rows of the result fact, still with the rules they fail."""
    return fact_results_with_lineage(failing, dims, (FAILED_RULES,))


def stored_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{root}/gold/{t}") for t in [t for _, t, _ in DIMENSIONS] + ["dim_test"]}


def write_star(spark: SparkSession, silver: dict[str, DataFrame], root: str) -> None:
    """Write the dimensions and both facts under ``<root>/gold`` from Silver, as they are published."""
    dims = write_dimensions(spark, silver, root)
    facts = write_facts(silver, dims, root)
    _put(fact_test_results(facts, dims, facts.count()), root, "fact_test_results")


def gold_layers(spark: SparkSession, source_dir: str) -> StoredLayers:
    """Silver and Gold for this input, each built on first use and read back afterwards."""
    return StoredLayers(spark, source_dir)


__all__ = ["FACT_RESULT_COLUMNS", "Layers", "StoredLayers", "gold_layers", "input_version", "layers"]
