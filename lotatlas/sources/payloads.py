"""Schemas and strict decoding for the JSON payloads of the auction API and the geocoder.

Each payload schema is declared once, as nested dicts. A key ending in '!' is required and non-null, a list
holds its element schema, and undeclared keys are ignored. Values are never coerced: the number 12 is not
accepted as the string "12". Validation and conversion expressions are generated from the schema, and each
body is parsed only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.functions.columns import evaluate_once
from lotatlas.functions.json_text import parse_json_value

TEXT = "text"
U32 = "u32"
NUMBER = "number"
ANY = "any"
PayloadSchema = str | list | dict

# API fields of a catalog record, in the same order as the catalog_feed columns `id` to `lot_version`.
RECORD_SCHEMA = {
    "id!": TEXT,
    "lotId!": TEXT,
    "namaLot!": TEXT,
    "nilaiLimit!": TEXT,
    "uangJaminan!": TEXT,
    "tanggalBatasJaminan": TEXT,
    "namaLokasi": TEXT,
    "unitKerjaId": TEXT,
    "namaUnitKerja": TEXT,
    "tglMulai": TEXT,
    "tglSelesai": TEXT,
    "status": TEXT,
    "caraPenawaran": TEXT,
    "version": U32,
}
# API fields of an asset, in the order they are stored in assets_json.
ASSET_SCHEMA = {
    "id!": TEXT,
    "nama": TEXT,
    "buktiKepemilikan": TEXT,
    "buktiKepemilikanNo": TEXT,
    "alamat": TEXT,
    "luas": TEXT,
    "stnk": TEXT,
    "nomorRangka": TEXT,
    "nopol": TEXT,
    "tahun": TEXT,
    "warna": TEXT,
    "jenisBarang": {"id!": TEXT, "nama!": TEXT},
    "jenisObjek": {"id!": TEXT, "nama!": TEXT},
}
# Map the API's seller and organizer fields to lot_details columns.
SELLER_COLUMNS = {
    "namaPenjual": "seller_name",
    "namaOrganisasiPenjual": "seller_org",
    "nomorTelepon": "seller_phone",
    "alamat": "seller_address",
    "namaKota": "seller_city",
    "namaProvinsi": "seller_province",
}
ORGANIZER_COLUMNS = {
    "namaUnitKerja": "organizer_office",
    "namaBank": "organizer_bank",
    "nomorTelepon": "organizer_phone",
    "alamat": "organizer_address",
}
DOCUMENT_SCHEMA = {
    **RECORD_SCHEMA,
    "permohonanId": TEXT,
    "kodeLot": TEXT,
    "views": U32,
    "content": {
        "barangs": [ASSET_SCHEMA],
        "seller": dict.fromkeys(SELLER_COLUMNS, TEXT),
        "organizer": dict.fromkeys(ORGANIZER_COLUMNS, TEXT),
        "attachments": [ANY],
    },
}
_ENVELOPE_SCHEMA = {
    "code!": U32,
    "message!": TEXT,
    "page": U32,
    "perPage": U32,
    "totalPage": U32,
    "totalItem": U32,
}

CATALOG_PAGE_SCHEMA = {**_ENVELOPE_SCHEMA, "data!": [RECORD_SCHEMA]}
DETAIL_RESPONSE_SCHEMA = {**_ENVELOPE_SCHEMA, "data!": DOCUMENT_SCHEMA}
PROVINCE_LIST_SCHEMA = {
    "status!": U32,
    "message!": TEXT,
    "data!": [{"id!": TEXT, "nama!": TEXT, "fullCode": TEXT, "code": TEXT}],
    "total_item": U32,
}
GEOCODE_RESPONSE_SCHEMA = {
    "status!": TEXT,
    "results!": [{"geometry!": {"location!": {"lat!": NUMBER, "lng!": NUMBER}}}],
}

# Spark parses numbers strictly but coerces any JSON token to a string. A variant preserves the original type.
_SPARK_TYPES = {TEXT: "variant", U32: "bigint", NUMBER: "double", ANY: "string"}
_TYPE_MISMATCH_MESSAGE = (
    "something else stands in place of an object, a list or a number"
)


def _iter_fields(schema: dict) -> Iterator[tuple[str, bool, PayloadSchema]]:
    """Yield (key, is_required, field_schema) for each field."""
    return (
        (key.removesuffix("!"), key.endswith("!"), field_schema)
        for key, field_schema in schema.items()
    )


def _to_spark_type(schema: PayloadSchema) -> str:
    if isinstance(schema, dict):
        return f"struct<{','.join(f'`{key}`:{_to_spark_type(field_schema)}' for key, _, field_schema in _iter_fields(schema))}>"
    return (
        f"array<{_to_spark_type(schema[0])}>"
        if isinstance(schema, list)
        else _SPARK_TYPES[schema]
    )


def _validation_error_sql(
    value: str, schema: PayloadSchema, required: bool, path: str
) -> str:
    """Build SQL that returns the first validation error of a parsed value, or null if it is valid.

    Covers what the parser does not check: missing values, non-strings in text fields, and out-of-range integers.
    """
    if schema == ANY:
        return "NULL"
    if schema == TEXT:
        allowed_types = "'STRING'" if required else "'STRING', 'VOID'"
        error_sql = f"IF(schema_of_variant({value}) IN ({allowed_types}), NULL, '{path} is not a string')"
    elif schema == U32:
        error_sql = (
            f"IF({value} >= 0 AND {value} < {2**32}, NULL, '{path} is out of range')"
        )
    elif schema == NUMBER:
        error_sql = "NULL"
    elif isinstance(schema, list):
        error_sql = f"array_min(transform({value}, item -> {_validation_error_sql('item', schema[0], True, f'{path}[]')}))"
    else:
        field_errors = (
            _validation_error_sql(
                f"{value}.`{key}`", field_schema, is_required, f"{path}.{key}"
            )
            for key, is_required, field_schema in _iter_fields(schema)
        )
        error_sql = f"coalesce({', '.join(field_errors)})"
    missing_error_sql = f"'{path} is missing'" if required else "NULL"
    return f"IF({value} IS NULL, {missing_error_sql}, {error_sql})"


def _conversion_sql(value: str, schema: PayloadSchema, required: bool) -> str:
    """Build SQL that casts the variants in a validated value to strings."""
    if isinstance(schema, dict):
        fields = (
            f"'{key}', {_conversion_sql(f'{value}.`{key}`', field_schema, is_required)}"
            for key, is_required, field_schema in _iter_fields(schema)
        )
        struct_sql = f"named_struct({', '.join(fields)})"
        return struct_sql if required else f"IF({value} IS NULL, NULL, {struct_sql})"
    if isinstance(schema, list):
        return f"transform({value}, item -> {_conversion_sql('item', schema[0], True)})"
    return f"CAST({value} AS STRING)" if schema == TEXT else value


def _select_path_sql(value: str, schema: PayloadSchema, path: list[str]) -> str:
    """Build SQL that selects the converted value at `path`. A path through an array returns an array."""
    if not path:
        return _conversion_sql(value, schema, required=False)
    if isinstance(schema, list):
        return (
            f"transform({value}, item -> {_select_path_sql('item', schema[0], path)})"
        )
    field_schema = {key: field_schema for key, _, field_schema in _iter_fields(schema)}[
        path[0].removesuffix("?")
    ]
    if path[0].endswith("?"):
        return f"{value}.`{path[0][:-1]}` IS NOT NULL"
    return _select_path_sql(f"{value}.`{path[0]}`", field_schema, path[1:])


def _undeclared_keys_sql(variant: str, schema: PayloadSchema, path: str) -> str:
    """Build SQL that lists the paths of the keys in a variant that are not declared in `schema`."""
    if isinstance(schema, list):
        array_sql = f"try_variant_get({variant}, '$', 'array<variant>')"
        paths_sql = f"flatten(transform({array_sql}, item -> {_undeclared_keys_sql('item', schema[0], f'{path}[]')}))"
    else:
        declared_keys = ", ".join(f"'{key}'" for key, _, _ in _iter_fields(schema))
        top_level_paths = f"transform(array_except(map_keys(object), array({declared_keys})), key -> concat('{path}.', key))"
        nested_paths = (
            _undeclared_keys_sql(f"object['{key}']", field_schema, f"{path}.{key}")
            for key, _, field_schema in _iter_fields(schema)
            if not isinstance(field_schema, str) and field_schema != [ANY]
        )
        map_sql = f"try_variant_get({variant}, '$', 'map<string,variant>')"
        paths_sql = f"transform(array({map_sql}), object -> concat({', '.join([top_level_paths, *nested_paths])}))[0]"
    return f"coalesce({paths_sql}, array())"


def find_undeclared_keys(body_col: str, schema: dict) -> Column:
    """Return the distinct paths, such as '$.data[].photos', of the keys in a valid body that decoding ignores."""
    return F.array_distinct(
        F.expr(_undeclared_keys_sql(f"try_parse_json(`{body_col}`)", schema, "$"))
    )


def decode(
    df: DataFrame, body: Column, schema: dict, paths: Mapping[str, str]
) -> DataFrame:
    """Validate `body` against `schema`, adding the error as `fault` and one column per entry in `paths` (null on error).

    Paths use dot notation, such as 'data.content.barangs'; a trailing '?' returns whether the value is non-null.
    Only the columns used downstream are converted.
    """
    # Spark scales its size estimate by row width at a projection, but not at a generator. If the wide parsed value came
    # directly from a generator, dropping it would make any archive look small enough to broadcast.
    # explode_outer works like `evaluate_once`; with a plain explode, Spark would infer a filter that parses the body again.
    wrapped = df.withColumn(
        "parsed", F.array(parse_json_value(body, _to_spark_type(schema)))
    )
    parsed = wrapped.withColumn("parsed", F.explode_outer("parsed"))
    validation_error = F.when(
        F.col("parsed").isNull(), _TYPE_MISMATCH_MESSAGE
    ).otherwise(F.expr(_validation_error_sql("parsed", schema, False, "$")))
    path_exprs = {
        name: _select_path_sql("parsed", schema, path.split("."))
        for name, path in paths.items()
    }
    columns = (
        f"IF(fault IS NULL, {expr}, NULL) AS `{name}`"
        for name, expr in path_exprs.items()
    )
    return parsed.withColumn("fault", evaluate_once(validation_error)).selectExpr(
        "* EXCEPT (parsed)", *columns
    )
