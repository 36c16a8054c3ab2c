"""Source tables for tests. All parcels, sales and texts are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelworks.plans.tables import LOOKUPS, ROLL, SALES

# A single-unit home that passes all validation checks. Column types are inferred from these values.
_DEFAULT_HOME = {
    "parcelid": 0,
    "id": 0,
    "airconditioningtypeid": 1,
    "architecturalstyletypeid": None,
    "bathroomcnt": 2.0,
    "bedroomcnt": 3.0,
    "buildingclasstypeid": None,
    "buildingqualitytypeid": 6.0,
    "calculatedbathnbr": 2.0,
    "calculatedfinishedsquarefeet": 1500.0,
    "finishedsquarefeet12": 1500.0,
    "fips": 6037,
    "fullbathcnt": 2.0,
    "garagecarcnt": 1.0,
    "garagetotalsqft": 300.0,
    "heatingorsystemtypeid": 2,
    "latitude": 34_000_000.0,
    "longitude": -118_000_000.0,
    "lotsizesquarefeet": 6000.0,
    "propertycountylandusecode": "0100",
    "propertylandusetypeid": 261,
    "propertyzoningdesc": "H1",
    "rawcensustractandblock": 60371066.461001,
    "regionidcity": 12.0,
    "regionidcounty": 3.0,
    "regionidneighborhood": 45.0,
    "regionidzip": 96001.0,
    "roomcnt": 6.0,
    "storytypeid": None,
    "typeconstructiontypeid": None,
    "unitcnt": 1.0,
    "yearbuilt": 1980.0,
    "structuretaxvaluedollarcnt": 200_000.0,
    "taxvaluedollarcnt": 450_000.0,
    "assessmentyear": 2016.0,
    "landtaxvaluedollarcnt": 250_000.0,
    "taxamount": 5400.0,
    "censustractandblock": 60371066461001.0,
}
_ROLL_SCHEMA = pa.schema(
    (
        name,
        pa.int32() if name == "fips" else pa.scalar(0 if value is None else value).type,
    )
    for name, value in _DEFAULT_HOME.items()
)
_SALES_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "parcelid": pa.int64(),
        "logerror": pa.float64(),
        "transactiondate": pa.string(),
    }
)
_DESCRIPTIONS = {
    "airconditioningtype": {
        1: "Central",
        2: "",
        3: None,
        5: "None",
        11: "Wall Unit",
        13: "Yes",
    },
    "heatingorsystemtype": {
        2: "Central",
        7: 'Floor, "old"',
        9: "Poêle ${x} \\ 'a'",
        24: "Yes",
    },
    "propertylandusetype": {246: "Duplex", 261: "House", 266: "Condominium"},
}

EDGE_CASE_STRINGS = (
    "",
    " ",
    "  padded  ",
    "None",
    "NA",
    "NULL",
    "null",
    "007",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "\\",
    'back\\"slash',
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "\ttab",
    "#hash",
    "é",
    "é",
    "Ｈ",
    "\U0001f3e0",
    "long " * 2000,
)
_EDGE_CASE_DATES = (
    None,
    "",
    "2017",
    "2017-",
    "2017-1",
    "2017-13-01",
    "2017-02-30",
    "0000-01-01",
    " 2017-03-04",
    "2017-03-04 10:00:00",
    "03/04/2017",
    "2017-03-04\n",
    "2016-02-29",
    "2018-01-02",
)


def make_home(parcel_id: int, **overrides: object) -> dict:
    """Build a parcel record from valid defaults, with ``overrides`` applied."""
    return {**_DEFAULT_HOME, "parcelid": parcel_id, "id": parcel_id, **overrides}


def make_sale(
    sale_id: int,
    parcel_id: int,
    logerror: float | None = 0.01,
    date: str | None = "2017-06-01",
) -> dict:
    return {
        "id": sale_id,
        "parcelid": parcel_id,
        "logerror": logerror,
        "transactiondate": date,
    }


def write_sources(
    source_dir: Path, parcels: Sequence[dict], sales: Sequence[dict]
) -> str:
    """Write all nine source tables as Parquet. The sales table is a directory so files can be appended."""
    (source_dir / f"{SALES}.parquet").mkdir(parents=True)
    append_sales_file(source_dir, sales)
    pq.write_table(
        pa.Table.from_pylist(list(parcels), _ROLL_SCHEMA),
        source_dir / f"{ROLL}.parquet",
    )
    for name, description_col in LOOKUPS.items():
        entries = _DESCRIPTIONS.get(name, {1: "Other"})
        lookup = pa.table(
            {f"{name}id": list(entries), description_col: list(entries.values())}
        )
        pq.write_table(lookup, source_dir / f"{name}.parquet")
    return str(source_dir)


def append_sales_file(source_dir: Path | str, sales: Sequence[dict]) -> Path:
    """Append a Parquet file to the sales table in ``source_dir``."""
    path = Path(source_dir) / f"{SALES}.parquet" / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(list(sales), _SALES_SCHEMA), path)
    return path


def make_edge_case_tables(size: int = 600) -> tuple[list[dict], list[dict]]:
    """Generate parcels and sales with nulls, ties, duplicates, key skew, unknown codes and edge-case strings."""
    rng = random.Random(7)
    parcels = [_make_edge_case_home(rng, 2**33 * (i & 1) + i) for i in range(size)]
    parcels.append(dict.fromkeys(_DEFAULT_HOME) | {"parcelid": -1, "id": -1})

    parcel_ids = [parcel["parcelid"] for parcel in parcels]
    sold_ids = (
        parcel_ids[20:]
        + rng.choices(parcel_ids, k=size // 4)
        + [parcel_ids[0]] * (size // 2)
        + [10**6] * 3
    )
    sales = []
    for sale_id, parcel_id in enumerate(sold_ids):
        valid_date = f"{rng.choice([2016] + [2017] * 9)}-{rng.randint(1, 12):02d}-{rng.randint(1, 4):02d}"
        logerror = rng.choice(
            [
                round(rng.gauss(0, 0.03), 2),
                rng.gauss(0, 0.03),
                rng.gauss(0, 0.03) ** 3 * 9e3,
            ]
        )
        date = rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.1 else valid_date
        sales.append(
            make_sale(
                sale_id, parcel_id, None if rng.random() < 0.02 else logerror, date
            )
        )
    sales += rng.choices(sales, k=40) + [sales[0]] * 60
    rng.shuffle(sales)
    return parcels, sales


def _make_edge_case_home(rng: random.Random, parcel_id: int) -> dict:
    area = float(round(rng.lognormvariate(7.3, 0.4)))
    structure_value = round(area * rng.uniform(60, 160), -3)
    land_value = round(rng.lognormvariate(12, 0.8), -3)
    home = make_home(
        parcel_id,
        airconditioningtypeid=rng.choice([None, 1, 1, 2, 3, 5, 11, 13, 99]),
        heatingorsystemtypeid=rng.choice([None, 2, 2, 7, 9, 99]),
        storytypeid=rng.choice([1] * 12 + [None]),
        typeconstructiontypeid=rng.choice([None] * 12 + [1, 99]),
        propertylandusetypeid=rng.choice([261] * 20 + [266] * 5 + [246, 275]),
        unitcnt=rng.choice([1.0] * 12 + [None] * 6 + [2.0]),
        bathroomcnt=rng.choice([0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.5]),
        bedroomcnt=float(rng.randint(0, 5)),
        roomcnt=rng.choice([0.0, 0.0, 5.0, 7.0, 9.0]),
        fullbathcnt=rng.choice([None, 1.0, 2.0]),
        garagecarcnt=rng.choice([None, None, 0.0, 1.0, 2.0]),
        calculatedfinishedsquarefeet=area,
        yearbuilt=float(rng.randint(1920, 2015)),
        latitude=rng.randint(6790, 6810) * 5000.0,
        longitude=rng.randint(-23620, -23590) * 5000.0,
        fips=rng.choice([6037, 6059, 6111] * 12 + [6999]),
        regionidzip=rng.choice(
            [96001.0] * 9
            + [96002.0, 96002.5, 100_000.0, 96100.0 + rng.randint(0, 40)]
            + [96003.0] * 9
        ),
        rawcensustractandblock=rng.choice(
            [0.0, 60371000.0, 60591234.5, 61110012.0030071, 60371234.1 + 0.2]
        ),
        propertyzoningdesc=rng.choice([None, *EDGE_CASE_STRINGS]),
        propertycountylandusecode=rng.choice(["0100", "010D", "1", ""]),
        structuretaxvaluedollarcnt=rng.choice([structure_value] * 9 + [None]),
        landtaxvaluedollarcnt=land_value,
        taxvaluedollarcnt=rng.choice(
            [structure_value + land_value] * 60 + [0.0, -5000.0]
        ),
        taxamount=round((structure_value + land_value) * 0.012, 2),
    )
    return {
        name: None if name not in ("parcelid", "id") and rng.random() < 0.004 else value
        for name, value in home.items()
    }
