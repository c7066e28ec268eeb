"""Parse landed documents into flat records in a single pass, without a shuffle.

Bodies are sent to Python in Arrow batches, parsed once, and returned with explicit schemas.
Joins, explodes and counts all run in Spark.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from areapulse.feeds import AREA_COLUMN, Feed
from areapulse.functions import bodies
from areapulse.operators.area_lists import flag_listed

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(bodies)

OK, UNLISTED = "ok", "unlisted"

# A parsed document uses many times the memory of its text, so limit how many are held at once.
_DOCUMENTS_PER_BATCH = 64


def validate_documents(
    documents_df: DataFrame,
    areas_df: DataFrame | None = None,
    fields_ddl: str = "",
    extract_fields: Callable[[dict], dict] = lambda _: {},
) -> DataFrame:
    """Add ``status``: ``unlisted`` (area not in ``areas_df``), ``empty``, ``malformed`` or ``ok``.

    ``extract_fields`` computes the extra columns declared in ``fields_ddl`` from the root object of
    each valid document. ``body`` is retained only for rejected documents.
    """
    flagged_df = (
        documents_df.withColumn("listed", F.lit(True))
        if areas_df is None
        else flag_listed(documents_df, areas_df)
    )
    extracted_schema = StructType.fromDDL(f"struct<{fields_ddl}>")
    output_schema = (
        StructType([*flagged_df.drop("body").schema, *extracted_schema])
        .add("usable", "boolean")
        .add("body", "string")
    )
    arrow_type = to_arrow_type(extracted_schema)

    def parse_body(body: str | None, is_listed: bool) -> dict | None:
        root = bodies.parse_root(body) if body and is_listed else None
        return None if root is None else extract_fields(root)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                chunk = batch.slice(offset, _DOCUMENTS_PER_BATCH)
                raw_bodies = chunk["body"].to_pylist()
                parsed_bodies = list(
                    map(parse_body, raw_bodies, chunk["listed"].to_pylist())
                )
                rejected_bodies = [
                    body if parsed is None else None
                    for body, parsed in zip(raw_bodies, parsed_bodies, strict=True)
                ]
                parsed_array = pa.array(parsed_bodies, arrow_type)
                result_arrays = [
                    *parsed_array.flatten(),
                    parsed_array.is_valid(),
                    pa.array(rejected_bodies, pa.string()),
                ]
                yield pa.record_batch(
                    [*chunk.drop_columns("body").columns, *result_arrays],
                    output_schema.names,
                )

    status = (
        F.when(F.col("usable"), OK)
        .when(~F.col("listed"), UNLISTED)
        .when(F.col("body") != "", "malformed")
        .otherwise("empty")
    )
    return (
        flagged_df.mapInArrow(parse_batches, output_schema)
        .withColumn("status", status)
        .drop("listed", "usable")
    )


def with_root(documents_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Run ``validate_documents`` and add the ``root`` object as compact JSON."""
    return validate_documents(
        documents_df,
        areas_df,
        "root string",
        lambda root: {"root": bodies.to_json(root)},
    )


def with_records(
    documents_df: DataFrame, areas_df: DataFrame | None, feeds: Sequence[Feed]
) -> DataFrame:
    """Run ``validate_documents`` and add a record array named after each section, plus ``defects`` with their content.

    Each record holds its ``declared`` fields in a struct, by dotted path, and its undeclared fields in
    the ``further`` map, by column name. A column name collision is reported as a defect with a ``path``,
    except for the record's own area code, which the document's area code silently overrides.
    """
    declared_fields = {
        feed.section: ({*feed.members.values(), AREA_COLUMN.upper()}, set(feed.columns))
        for feed in feeds
    }

    def extract_sections(root: dict) -> dict:
        result = {"defects": (defects := [])}
        for name, (paths, columns) in declared_fields.items():
            section, result[name] = root.get(name), []
            for flat_record in map(bodies.flatten, bodies.extract_records(section)):
                undeclared, collisions = bodies.extract_undeclared_fields(
                    flat_record, paths, columns
                )
                result[name].append((flat_record, list(undeclared.items())))
                defects += [
                    (name, path, "displaced_member", value)
                    for path, value in collisions.items()
                ]
            if reason := bodies.get_defect_reason(section):
                defects.append((name, None, reason, bodies.to_json(section)))
        return result

    field_ddls = [
        "defects array<struct<section string, path string, reason string, content string>>"
    ]
    for feed in feeds:
        declared_ddl = ", ".join(f"`{path}` string" for path in feed.members.values())
        field_ddls.append(
            f"{feed.section} array<struct<declared struct<{declared_ddl}>, further map<string, string>>>"
        )
    return validate_documents(
        documents_df, areas_df, ", ".join(field_ddls), extract_sections
    )


def with_defects(
    documents_df: DataFrame, areas_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Run ``validate_documents`` and add ``defects``: each fully or partially invalid ``section`` and the ``reason``."""
    sections = [feed.section for feed in feeds]

    def extract_defects(root: dict) -> dict:
        return {
            "defects": [
                (name, reason)
                for name in sections
                if (reason := bodies.get_defect_reason(root.get(name)))
            ]
        }

    return validate_documents(
        documents_df,
        areas_df,
        "defects array<struct<section string, reason string>>",
        extract_defects,
    )


def with_shapes(
    documents_df: DataFrame, areas_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Run ``validate_documents`` and add ``shapes``: each ``section``, its JSON type (``shape``) and ``records`` count."""
    sections = [feed.section for feed in feeds]

    def extract_shapes(root: dict) -> dict:
        json_types = {
            name: bodies.get_json_type(root[name]) if name in root else "missing"
            for name in sections
        }
        return {
            "shapes": [
                (name, json_type, len(bodies.extract_records(root.get(name))))
                for name, json_type in json_types.items()
            ]
        }

    return validate_documents(
        documents_df,
        areas_df,
        "shapes array<struct<section string, shape string, records bigint>>",
        extract_shapes,
    )


def with_paths(
    documents_df: DataFrame, areas_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Run ``validate_documents`` and add ``records``: each record's ``section``, dotted ``paths`` and ``null_paths``."""
    sections = [feed.section for feed in feeds]

    def extract_paths(root: dict) -> dict:
        flat_records = [
            (name, bodies.flatten(record))
            for name in sections
            for record in bodies.extract_records(root.get(name))
        ]
        return {
            "records": [
                (name, list(record), [path for path in record if record[path] is None])
                for name, record in flat_records
            ]
        }

    fields_ddl = "records array<struct<section string, paths array<string>, null_paths array<string>>>"
    return validate_documents(documents_df, areas_df, fields_ddl, extract_paths)
