"""The saved scoring pipeline: feature order, fill values, vocabularies and trees.

A pipeline is three small tables, and a fourth once it is calibrated:

* ``spec``  - ``position, column_name, source_type, sink_type, fill_number,
  fill_text``: the prediction table's columns in order. The key comes first,
  then ``prediction`` and ``probability``, then the features in the order the
  trees read them.
* ``codes`` - ``column_name, category, code``: the vocabulary of each string
  feature.
* ``nodes`` - the trees in the node-table layout of ``trees``.
* ``calibration`` - the fraud frequency observed in each range of probabilities,
  in the layout of ``calibration``.

Batch and stream scoring call the same ``transform``: fill missing values,
evaluate the trees on the filled values, and store each string feature as its
code. Nothing in a row's score depends on the other rows.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore import KEY
from txnscore.operators import trees
from txnscore.operators.encoding import Vocabularies, apply_fills, encode_categories, fill_sql
from txnscore.schema import col_ref, parse_type

SCORE_COLUMNS = ("prediction", "probability")
SPEC_SCHEMA = (
    "position int, column_name string, source_type string, sink_type string, fill_number double, fill_text string"
)
CODES_SCHEMA = "column_name string, category string, code int"


COMPLETE = "COMPLETE"


def file_system(spark: SparkSession, path: str):
    """Spark's file system of a path, and the path for it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def saved_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a saved pipeline, oldest first."""
    files, pattern = file_system(spark, f"{path.rstrip('/')}/version-*/{COMPLETE}")
    return sorted(found.getPath().getParent().toString() for found in files.globStatus(pattern) or [])


@dataclass
class ScoringPipeline:
    spec: DataFrame
    codes: DataFrame
    nodes: DataFrame
    key: str = KEY
    calibration: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    # -- model state on the driver (bounded: features, nodes and short vocabularies) --
    def _spec_rows(self) -> list:
        if "spec" not in self._cache:
            self._cache["spec"] = sorted(self.spec.collect(), key=lambda r: r["position"])
        return self._cache["spec"]

    def feature_names(self) -> list[str]:
        return [r["column_name"] for r in self._spec_rows() if r["column_name"] not in (self.key, *SCORE_COLUMNS)]

    def feature_types(self) -> dict[str, T.DataType]:
        return {
            r["column_name"]: parse_type(r["source_type"])
            for r in self._spec_rows()
            if r["column_name"] not in (self.key, *SCORE_COLUMNS)
        }

    def string_features(self) -> list[str]:
        return [c for c, t in self.feature_types().items() if isinstance(t, T.StringType)]

    def fills(self) -> dict[str, tuple]:
        return {
            r["column_name"]: (r["fill_number"], r["fill_text"])
            for r in self._spec_rows()
            if r["column_name"] not in (self.key, *SCORE_COLUMNS)
        }

    def vocabularies(self) -> Vocabularies:
        if "vocabularies" not in self._cache:
            self._cache["vocabularies"] = Vocabularies.of(self.codes)
        return self._cache["vocabularies"]

    def node_rows(self) -> list[dict]:
        if "nodes" not in self._cache:
            self._cache["nodes"] = trees.collect_nodes(self.nodes)
        return self._cache["nodes"]

    def sink_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(r["column_name"], parse_type(r["sink_type"]), True) for r in self._spec_rows()]
        )

    def message_fields(self) -> list[tuple[str, str]]:
        """``(name, type name)`` of the key and features, as the message schema."""
        return [
            (r["column_name"], r["source_type"])
            for r in self._spec_rows()
            if r["column_name"] not in SCORE_COLUMNS
        ]

    # -- transforms ----------------------------------------------------------
    def fill(self, df: DataFrame) -> DataFrame:
        """Fill missing features (null, NaN or absent) with the saved values."""
        return apply_fills(df, self.fills(), self.feature_types())

    def encode(self, filled: DataFrame) -> DataFrame:
        """String features as their saved codes; unlisted values get the code count."""
        return encode_categories(filled, self.vocabularies(), self.string_features())

    def score(self, filled: DataFrame) -> DataFrame:
        """``margin``, ``probability`` and ``prediction`` for filled rows."""
        return trees.score_with_nodes(filled, self.node_rows())

    def margin_on_raw(self, df: DataFrame):
        """Margin of unfilled rows as one expression, filling inside each test."""
        present = {f.name: f.dataType for f in df.schema.fields}
        types = self.feature_types()
        fills = self.fills()
        exprs = {c: f"({fill_sql(c, fills[c], types[c], present)})" for c in fills}
        return trees.margin_expression(self.node_rows(), ref_of=lambda name: exprs.get(name, col_ref(name)))

    def predict(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Key, ``margin``, ``probability``, ``prediction`` and ``keep`` columns; reads only what the trees test."""
        return self.score(self.fill(df)).select(self.key, "margin", "probability", "prediction", *[F.col(col_ref(k)) for k in keep])

    def predict_beside(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` unchanged, with the fraud probability in a new column; missing values are filled for the trees alone."""
        return df.withColumn(name, trees.score_columns(self.margin_on_raw(df))["probability"][1])

    def predict_without_each(self, df: DataFrame, keep: tuple[str, ...] = (), above: float = -math.inf) -> DataFrame:
        """``keep`` columns and margins, with each tested feature missing in turn, of the rows with a margin over ``above``."""
        types, fills = self.feature_types(), self.fills()
        missing = {c: fill_sql(c, fills[c], types[c], present={}) for c in types}
        return trees.margins_without_each(self.fill(df), self.node_rows(), missing, list(keep), above)

    def transform(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rows in the prediction table's layout, plus ``margin`` and ``keep`` columns."""
        feats = self.feature_names()
        filled = self.fill(df)
        scored = self.score(filled)
        coded = self.encode(scored)
        out = [f"CAST({col_ref(self.key)} AS BIGINT) AS {col_ref(self.key)}", "prediction", "probability"]
        out += [f"CAST({col_ref(c)} AS DOUBLE) AS {col_ref(c)}" for c in feats]
        out += ["margin"] + [col_ref(k) for k in keep if k not in feats and k != self.key]
        return coded.selectExpr(*out)

    # -- persistence -----------------------------------------------------------
    def save(self, path: str, overwrite: bool = True) -> str:
        """Write the tables as a new version under ``path``, which then replaces the earlier one.

        The version counts from the moment when its last file, an empty marker, is there.
        A save that fails before leaves the earlier version in use. Earlier versions stay
        on disk, for readers that still use them; their owner may delete them.
        """
        spark = self.spec.sparkSession
        versions = saved_versions(spark, path)
        if versions and not overwrite:
            raise FileExistsError(f"{path} already holds a pipeline")
        number = int(versions[-1].rsplit("version-", 1)[1].split("-")[0]) + 1 if versions else 1
        folder = f"{path.rstrip('/')}/version-{number:06d}-{uuid.uuid4().hex[:8]}"
        self.spec.coalesce(1).write.parquet(f"{folder}/spec")
        self.codes.write.parquet(f"{folder}/codes")
        self.nodes.coalesce(1).write.parquet(f"{folder}/nodes")
        if self.calibration is not None:
            self.calibration.write.parquet(f"{folder}/calibration")
        files, marker = file_system(spark, f"{folder}/{COMPLETE}")
        files.create(marker, False).close()
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str, key: str = KEY) -> "ScoringPipeline":
        """The latest complete version under ``path``."""
        versions = saved_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"{path} holds no complete pipeline")
        files, steps = file_system(spark, f"{versions[-1]}/calibration")
        return cls(
            spec=spark.read.parquet(f"{versions[-1]}/spec"),
            codes=spark.read.parquet(f"{versions[-1]}/codes"),
            nodes=spark.read.parquet(f"{versions[-1]}/nodes"),
            key=key,
            calibration=spark.read.parquet(steps.toString()) if files.exists(steps) else None,
        )

    @classmethod
    def from_tables(cls, spec: DataFrame, codes: DataFrame, nodes: DataFrame, key: str = KEY) -> "ScoringPipeline":
        return cls(
            spec=spec.select("position", "column_name", "source_type", "sink_type", "fill_number", "fill_text"),
            codes=codes.select("column_name", "category", F.col("code").cast("int").alias("code")).dropDuplicates(),
            nodes=nodes.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in trees.NODE_SCHEMA.fields])
            .dropDuplicates(["tree_id", "node_id"]),
            key=key,
        )


def build_spec(spark: SparkSession, fills: DataFrame, types: dict[str, T.DataType], key: str = KEY) -> DataFrame:
    """The spec table of a trained pipeline: key, scores, then features by code point."""
    feats = sorted(types, key=lambda s: s.encode("utf-8"))
    fill_rows = {r["column_name"]: (r["fill_number"], r["fill_text"]) for r in fills.collect()}
    rows = [(0, key, "bigint", "bigint", None, None), (1, "prediction", None, "double", None, None),
            (2, "probability", None, "array<double>", None, None)]
    for i, c in enumerate(feats):
        num, text = fill_rows.get(c, (None, None))
        rows.append((3 + i, c, types[c].simpleString(), "double", num, text))
    return spark.createDataFrame(rows, SPEC_SCHEMA)
