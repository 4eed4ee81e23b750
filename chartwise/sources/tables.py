"""Input tables: declared schemas, schema checks and readers.

Each input is a Parquet dataset ``<root>/<name>.parquet``. Readers check the
columns a job relies on before any work starts, so a renamed or retyped
column fails fast instead of producing silently wrong joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", _L), ("gender", _S), ("anchor_age", _I),
                        ("anchor_year", _I), ("dod", T.DateType())),
    "admissions": _schema(("hadm_id", _L), ("subject_id", _L), ("admittime", _NTZ),
                          ("dischtime", _NTZ), ("deathtime", _NTZ), ("admission_type", _S),
                          ("admission_location", _S), ("hospital_expire_flag", _I)),
    "icustays": _schema(("stay_id", _L), ("subject_id", _L), ("hadm_id", _L),
                        ("first_careunit", _S), ("intime", _NTZ), ("outtime", _NTZ),
                        ("los", _D)),
    "chartevents": _schema(("subject_id", _L), ("hadm_id", _L), ("stay_id", _L),
                           ("charttime", _NTZ), ("storetime", _NTZ), ("itemid", _L),
                           ("valuenum", _D), ("valueuom", _S)),
    "inputevents": _schema(("subject_id", _L), ("hadm_id", _L), ("stay_id", _L),
                           ("orderid", _L), ("starttime", _NTZ), ("endtime", _NTZ),
                           ("itemid", _L), ("amount", _D), ("amountuom", _S), ("rate", _D),
                           ("statusdescription", _S)),
    "d_items": _schema(("itemid", _L), ("label", _S), ("abbreviation", _S), ("linksto", _S),
                       ("category", _S), ("unitname", _S)),
    "diagnoses_icd": _schema(("subject_id", _L), ("hadm_id", _L), ("seq_num", _I),
                             ("icd_code", _S), ("icd_version", _I)),
    "microbiologyevents": _schema(("microevent_id", _L), ("subject_id", _L), ("hadm_id", _L),
                                  ("chartdate", T.DateType()), ("charttime", _NTZ),
                                  ("spec_type_desc", _S), ("org_name", _S),
                                  ("interpretation", _S)),
    "sepsis3": _schema(("subject_id", _L), ("stay_id", _L), ("antibiotic_time", _NTZ),
                       ("culture_time", _NTZ), ("suspected_infection_time", _NTZ),
                       ("sofa_time", _NTZ), ("sofa_score", _I), ("sepsis3", T.BooleanType())),
    "sofa": _schema(("stay_id", _L), ("hr", _I), ("starttime", _NTZ), ("endtime", _NTZ),
                    ("sofa_24hours", _I)),
    "station_weather": _schema(("station_id", _L), ("lat", _D), ("lon", _D),
                               ("storm_name", _S), ("obs_date", T.DateType()),
                               ("temperature", _D), ("humidity", _D), ("wind_speed", _D),
                               ("pressure", _D), ("wave_height", _D), ("wave_period", _D),
                               ("storm", _I)),
    "paper_texts": _schema(("doc_id", _L), ("file_name", _S), ("text", _S)),
}


def validate_schema(df: DataFrame, expected: T.StructType, name: str = "input") -> DataFrame:
    """Check that ``df`` has every expected column with a compatible type.

    Extra columns are allowed. Integer widths may differ (an ``int`` code
    column is accepted where ``bigint`` is declared) and zoned timestamps are
    accepted for zone-free ones; anything else raises ``ValueError``.
    """
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    stamps = (T.TimestampType, T.TimestampNTZType)
    problems = []
    for field in expected.fields:
        got = actual.get(field.name.lower())
        want = field.dataType
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got == want:
            continue
        elif isinstance(got, integral) and isinstance(want, integral):
            continue
        elif isinstance(got, stamps) and isinstance(want, stamps):
            continue
        elif isinstance(got, (T.FloatType, T.DoubleType, T.DecimalType) + integral) and \
                isinstance(want, T.DoubleType):
            continue
        else:
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"expected {want.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df


def conform(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Cast the expected columns to their declared types, keeping extra columns."""
    wanted = {f.name.lower(): f for f in expected.fields}
    cols = []
    for f in df.schema.fields:
        target = wanted.get(f.name.lower())
        if target is not None and f.dataType != target.dataType:
            cols.append(df[f.name].cast(target.dataType).alias(target.name))
        else:
            cols.append(df[f.name])
    return df.select(*cols)


def scan_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read input table ``name`` from ``<root>/<name>.parquet``.

    The read is lazy: later projections and filters are pushed into the
    Parquet scan. With ``validate`` the declared schema is checked first and
    the declared column types are enforced.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if validate and schema is not None:
        validate_schema(df, schema, name)
        df = conform(df, schema)
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             encoding: str = "ISO-8859-1", header: bool = True) -> DataFrame:
    """Read a delimited text file with a header, Latin-1 by default.

    Without ``schema`` every column is read as text (no inference pass);
    cast explicitly afterwards.
    """
    reader = spark.read.option("header", header).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


class Tables:
    """Lazy, cached access to the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = True):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name, self.validate)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
