"""Read and write CSV in the standard dialect or the decimal-comma dialect for reporting tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from warnpanel.functions.columns import quoted


@dataclass(frozen=True)
class Dialect:
    """The field delimiter and decimal separator of a CSV format."""

    name: str
    separator: str
    decimal_mark: str

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV options. Whitespace is preserved: it is part of titles and invalid in dates."""
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


STANDARD = Dialect("standard", separator=",", decimal_mark=".")
LOCALE = Dialect("locale", separator=";", decimal_mark=",")


def write_csv(
    frame: DataFrame,
    path: str,
    dialect: Dialect = STANDARD,
    *,
    single_file: bool = False,
) -> None:
    """Overwrite the CSV folder at ``path``. Doubles keep full precision; nulls are empty fields.

    ``single_file`` coalesces to one partition, so use it only for output meant to be opened by hand.
    """
    if dialect.decimal_mark != ".":
        frame = _convert_doubles(
            frame, frame.schema, f"replace(string({{}}), '.', '{dialect.decimal_mark}')"
        )
    if single_file:
        frame = frame.coalesce(1)
    frame.write.options(**dialect.options).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = STANDARD
) -> DataFrame:
    """Read a CSV folder with ``schema``, failing on mismatched headers or malformed rows."""
    reader = spark.read.options(**dialect.options, enforceSchema=False, mode="FAILFAST")
    if dialect.decimal_mark == ".":
        return reader.schema(schema).csv(path)
    raw_fields = [
        StructField(f.name, StringType()) if _is_double(f) else f for f in schema
    ]
    return _convert_doubles(
        reader.schema(StructType(raw_fields)).csv(path),
        schema,
        f"double(replace({{}}, '{dialect.decimal_mark}', '.'))",
    )


def write_and_read_csv(
    frame: DataFrame, path: str, dialect: Dialect = STANDARD
) -> DataFrame:
    """Overwrite the CSV folder at ``path`` and read it back."""
    write_csv(frame, path, dialect)
    return read_csv(frame.sparkSession, path, frame.schema, dialect)


def read_text_csv(
    spark: SparkSession, path: str, dialect: Dialect = STANDARD, **options: str
) -> DataFrame:
    """Read CSV files as string columns named by the header, without schema inference."""
    return spark.read.options(**dialect.options, enforceSchema=False, **options).csv(
        str(path)
    )


def _is_double(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType)


def _convert_doubles(frame: DataFrame, schema: StructType, template: str) -> DataFrame:
    """Apply an SQL template to the columns that ``schema`` declares as doubles."""
    columns = [(quoted(field.name), _is_double(field)) for field in schema]
    return frame.selectExpr(
        *(
            f"{template.format(name)} AS {name}" if is_double else name
            for name, is_double in columns
        )
    )
