"""Schema definitions for the source tables and the daily pipeline's output tables.

Every read uses an explicit schema, so empty or missing tables still have columns, and columns
missing from older files are read as null. Tables used by a single job are defined with that job.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW = "raw"
CLEANSED = "cleansed"
CURATED = "curated"
ZONES = (RAW, CLEANSED, CURATED)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

ID = "id"
DATE_COLUMNS = ("year", "month", "day")
PRODUCT_KEY = ("drug_brand_name", "drug")


class SchemaMismatch(ValueError):
    """Raised when data does not match its table's declared schema."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A lake table definition.

    ``key`` lists the columns, if any, that uniquely identify a row within a date partition. A
    ``dated`` table is partitioned by year/month/day; ``schema`` excludes these partition columns.
    """

    zone: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated: bool = True

    def __str__(self) -> str:
        return f"{self.zone}/{self.name}"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def has_ids(self) -> bool:
        """Whether the table has the source's increasing ``id``, used for incremental loads."""
        return ID in self.columns

    @property
    def stored_schema(self) -> StructType:
        """The full table schema, including any date partition columns."""
        if not self.dated:
            return self.schema
        return build_schema(self.schema, **dict.fromkeys(DATE_COLUMNS, INT))

    def check(self, actual_schema: StructType, *, allow_extra: bool = False) -> None:
        """Raise :class:`SchemaMismatch` listing any missing or extra columns and type conflicts."""
        expected = {field.name: field.dataType.simpleString() for field in self.schema}
        actual = {field.name: field.dataType.simpleString() for field in actual_schema}
        errors = [f"{name} is missing" for name in expected if name not in actual]
        errors += [
            f"{name} is {actual[name]}, not {data_type}"
            for name, data_type in expected.items()
            if actual.get(name, data_type) != data_type
        ]
        if not allow_extra:
            errors += [
                f"{name} is not declared" for name in actual if name not in expected
            ]
        if errors:
            raise SchemaMismatch(f"{self}: {'; '.join(errors)}")


# Raw tables have the same names and columns as their source tables.

RAW_DRUG = Table(
    RAW,
    "drug",
    build_schema(
        id=BIGINT,
        prscrbr_geo_lvl=TEXT,
        prscrbr_geo_cd=TEXT,
        brnd_name=TEXT,
        gnrc_name=TEXT,
        opioid_drug_flag=TEXT,
        antbtc_drug_flag=TEXT,
        antpsyct_drug_flag=TEXT,
        inserted_at=TIMESTAMP,
    ),
    key=("id",),
)

RAW_PRESCRIBER = Table(
    RAW,
    "prescriber",
    build_schema(
        id=BIGINT,
        prscrbr_npi=BIGINT,
        prscrbr_last_org_name=TEXT,
        prscrbr_first_name=TEXT,
        prscrbr_ent_cd=TEXT,
        prscrbr_st1=TEXT,
        prscrbr_city=TEXT,
        prscrbr_state_abrvtn=TEXT,
        prscrbr_type=TEXT,
        inserted_at=TIMESTAMP,
    ),
    key=("id",),
)

RAW_CLAIMS = Table(
    RAW,
    "prescriber_drug",
    build_schema(
        id=BIGINT,
        prscrbr_npi=BIGINT,
        prscrbr_last_org_name=TEXT,
        prscrbr_first_name=TEXT,
        prscrbr_city=TEXT,
        prscrbr_state_abrvtn=TEXT,
        prscrbr_type=TEXT,
        brnd_name=TEXT,
        gnrc_name=TEXT,
        tot_clms=INT,
        tot_day_suply=INT,
        tot_drug_cst=MONEY,
        tot_benes=INT,
        inserted_at=TIMESTAMP,
    ),
    key=("id",),
)

RAW_DETAIL = Table(
    RAW,
    "prescriber_detail",
    build_schema(
        npi=BIGINT,
        nppes_provider_last_org_name=TEXT,
        nppes_provider_first_name=TEXT,
        nppes_provider_city=TEXT,
        nppes_provider_state=TEXT,
        nppes_provider_country=TEXT,
        specialty_description=TEXT,
        description_flag=TEXT,
        drug_name=TEXT,
        generic_name=TEXT,
        bene_count=INT,
        total_claim_count=INT,
        total_day_supply=INT,
        total_drug_cost=MONEY,
        bene_count_ge65=INT,
        bene_count_ge65_suppress_flag=TEXT,
        total_claim_count_ge65=INT,
        ge65_suppress_flag=TEXT,
        total_day_supply_ge65=INT,
        total_drug_cost_ge65=MONEY,
    ),
)

RAW_CHANGES = Table(
    RAW,
    "prescriber_drug_change",
    build_schema(
        change_id=BIGINT,
        row_id=BIGINT,
        op=TEXT,
        tot_clms=INT,
        tot_drug_cst=MONEY,
        changed_at=TIMESTAMP,
    ),
    dated=False,
)

RAW_TOWNS = Table(
    RAW,
    "state_city",
    build_schema(
        id=BIGINT,
        city=TEXT,
        state_code=TEXT,
        state_name=TEXT,
        county_name=TEXT,
        population=BIGINT,
        zips=TEXT,
    ),
    key=("id",),
)

CLEANSED_DRUG = Table(
    CLEANSED,
    "drug",
    build_schema(drug_brand_name=TEXT, drug=TEXT, drug_type=TEXT),
    key=PRODUCT_KEY,
)

CLEANSED_PRESCRIBER = Table(
    CLEANSED,
    "prescriber",
    build_schema(
        presc_id=BIGINT, presc_type=TEXT, presc_city=TEXT, prscrbr_state_code=TEXT
    ),
)

CLEANSED_CLAIMS = Table(
    CLEANSED,
    "prescriber_drug",
    build_schema(
        presc_id=BIGINT,
        presc_state_code=TEXT,
        presc_specialty=TEXT,
        drug_brand_name=TEXT,
        drug=TEXT,
        total_claims=INT,
        total_drug_cost=MONEY,
        presc_fullname=TEXT,
    ),
)

DRUG_REPORT = Table(
    CURATED,
    "drug_report",
    build_schema(
        drug_brand_name=TEXT,
        drug=TEXT,
        total_claims=BIGINT,
        total_cost=MONEY_TOTAL,
        drug_type=TEXT,
    ),
    key=PRODUCT_KEY,
)

PRESCRIBER_REPORT = Table(CURATED, "prescriber_report", RAW_DETAIL.schema)
