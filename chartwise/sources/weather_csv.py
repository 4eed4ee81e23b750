"""Reader for daily station weather exported as a Latin-1 CSV with a header.

The export names its columns ``numer_sta``, ``lat``, ``lon``, ``storm name``,
``date``, ``Temperature``, ``Humidity``, ``Wind speed``, ``Pressure``,
``Wave height``, ``Wave period`` and ``Storm``. The reader maps them to the
library's ``station_weather`` schema so every weather job can run on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.sources.tables import SCHEMAS, read_csv, validate_schema

# Export column -> library column, in the export's order.
EXPORT_COLUMNS = {
    "numer_sta": "station_id",
    "lat": "lat",
    "lon": "lon",
    "storm name": "storm_name",
    "date": "obs_date",
    "Temperature": "temperature",
    "Humidity": "humidity",
    "Wind speed": "wind_speed",
    "Pressure": "pressure",
    "Wave height": "wave_height",
    "Wave period": "wave_period",
    "Storm": "storm",
}


def read_weather_csv(spark: SparkSession, path: str, date_format: str | None = None,
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the weather export at ``path`` as a ``station_weather`` table.

    All columns are read as text and cast explicitly; ``date_format`` is a
    Spark date pattern (ISO dates when omitted). Empty or unparsable
    measures become NULL.
    """
    raw = read_csv(spark, path, encoding=encoding)
    missing = [c for c in EXPORT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"weather export lacks columns {missing}")
    target = {f.name: f.dataType for f in SCHEMAS["station_weather"].fields}
    cols = []
    for source, name in EXPORT_COLUMNS.items():
        c = F.col(f"`{source}`")
        if name == "obs_date":
            c = F.to_date(c, date_format) if date_format else F.to_date(c)
        elif name != "storm_name":
            c = F.expr(f"try_cast(`{source}` AS {target[name].simpleString()})")
        cols.append(c.alias(name))
    return validate_schema(raw.select(*cols), SCHEMAS["station_weather"], "station_weather")
