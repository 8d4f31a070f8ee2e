"""Schemas and source-to-library column name mappings for the ten billing tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)


class SchemaError(ValueError):
    """Raised when a table or column is missing, or a column does not have its declared type."""


class Field(NamedTuple):
    """A column definition: its source name, data type and name in this library."""

    source_name: str
    data_type: DataType
    name: str


@dataclass(frozen=True)
class Table:
    """A source table definition. Its first column is an ID that can be used to partition reads."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        """The declared schema, using the source column names."""
        return StructType(
            [StructField(f.source_name, f.data_type) for f in self.fields]
        )

    @property
    def names(self) -> list[str]:
        """The library's column names."""
        return [f.name for f in self.fields]

    @property
    def columns(self) -> str:
        """The library's column names and types as a DDL string."""
        return ", ".join(f"{f.name} {f.data_type.simpleString()}" for f in self.fields)

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaError` on missing columns or type mismatches. Extra columns are allowed."""
        actual_types = {
            column.name.lower(): column.dataType for column in actual_schema
        }
        errors = []
        for name, expected_type, _ in self.fields:
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif actual_types[name] != expected_type:
                errors.append(
                    f"column {name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

    def renamed(self, df: DataFrame) -> DataFrame:
        """Select the declared source columns and alias them to the library's column names."""
        return df.selectExpr(*(f"`{f.source_name}` AS `{f.name}`" for f in self.fields))


CHARGES = Table(
    "tbltransaction",
    (
        Field("id", ID, "charge_id"),
        Field("labtestidentifier", TEXT, "order_number"),
        Field("performinglabid", ID, "lab_id"),
        Field("procedureid", ID, "procedure_id"),
        Field("servicedate", TIMESTAMP, "service_date"),
        Field("cpt", TEXT, "cpt_code"),
        Field("clientid", ID, "client_id"),
        Field("providerid", ID, "provider_id"),
    ),
)
LEDGER = Table(
    "tbltransaction_detail",
    (
        Field("id", ID, "entry_id"),
        Field("transactionid", ID, "charge_id"),
        Field("type", INTEGER, "type_id"),
        Field("amount", MONEY, "amount"),
        Field("claimid", ID, "claim_id"),
        Field("postdate", TIMESTAMP, "post_date"),
    ),
)
CLAIMS = Table(
    "tblclaims",
    (
        Field("id", ID, "claim_id"),
        Field("payerid", ID, "payer_id"),
        Field("submitteddate", TIMESTAMP, "submitted_date"),
    ),
)
ADVICE = Table(
    "tblclaim_remittance_transaction_advice",
    (
        Field("transactiondetailid", ID, "entry_id"),
        Field("claimtransactionremittanceid", ID, "remittance_id"),
        Field("code", TEXT, "code"),
        Field("sequence", INTEGER, "sequence"),
    ),
)
DIAGNOSES = Table(
    "tbltransaction_dx",
    (
        Field("transactionid", ID, "charge_id"),
        Field("dxcode", TEXT, "code"),
        Field("sequence", INTEGER, "sequence"),
    ),
)
LABS = Table(
    "tbllabcompany", (Field("id", ID, "lab_id"), Field("longname", TEXT, "lab_name"))
)
PAYERS = Table(
    "tblpayer",
    (
        Field("id", ID, "payer_id"),
        Field("code", TEXT, "code"),
        Field("name", TEXT, "short_name"),
        Field("longname", TEXT, "long_name"),
        Field("financialclassid", ID, "class_id"),
    ),
)
FINANCIAL_CLASSES = Table(
    "tblfinancialclass",
    (Field("id", ID, "class_id"), Field("description", TEXT, "payer_group")),
)
CLIENTS = Table(
    "tblclient",
    (
        Field("id", ID, "client_id"),
        Field("code", TEXT, "code"),
        Field("name", TEXT, "name"),
    ),
)
PROVIDERS = Table(
    "tblprovider",
    (
        Field("id", ID, "provider_id"),
        Field("code", TEXT, "code"),
        Field("firstname", TEXT, "first_name"),
        Field("mi", TEXT, "middle_initial"),
        Field("lastname", TEXT, "last_name"),
        Field("suffix", TEXT, "suffix"),
        Field("degree", TEXT, "degree"),
    ),
)

TABLES = (
    CHARGES,
    LEDGER,
    CLAIMS,
    ADVICE,
    DIAGNOSES,
    LABS,
    PAYERS,
    FINANCIAL_CLASSES,
    CLIENTS,
    PROVIDERS,
)
