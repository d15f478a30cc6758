"""A small edge-case export with nulls, blanks, ties, extreme values and a hot key in every table.

All data is synthetic. The misspelt and whitespace-padded names are intentional.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import write_export

BRANDS = [
    None,
    "",
    " ",
    "Amox",
    "Amox ",
    "amox",
    "Amoxx",
    "Ämox",
    "Ämox",
    "ｚ",
    "😀",
    "x" * 900,
]
GENERICS = [
    None,
    "",
    "Amox",
    " AMOX",
    "beta",
    "beta\t",
    "Beta",
    "gamma's",
    'q"uote',
    "ｚ",
    "😀",
]
SPECIALTIES = [None, "", "Dentistry", "dentistry", "Surgery"]
STATES = [None, "", "AA", "aa", " AA", "BB", "ZZ"]
CITIES = [None, "", " ", "Town", "town ", "Öden", "Port"]
NAMES = [None, "", "Ann", "ann ", "Anne", "Änn", "Bo"]
FLAGS = [None, "", "Y", "Y", "Y", "y", "Y ", "N", "N"]
COUNTS = [None, 0, -3, 1, 5, 11, 11, 40, 2**31 - 1, -(2**31)]
COSTS = [
    None,
    *map(Decimal, ["0", "-1.01", "0.01", "2.50", "2.50", "77.77", "99999999999.99"]),
]
PRESCRIBERS = [-5, 0, *range(1, 70), 2**63 - 1]
INSTANTS = [
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    *(datetime(2024, 2, day, 0) for day in (18, 19, 20, 22, 23, 29)),
    *(datetime(2024, 2, day, 23, 59, 59, 999_999) for day in (17, 20, 22, 29)),
    *(datetime(2024, 3, day, 0) for day in (1, 7, 8)),
    datetime(2024, 3, 10, 2, 30),
]


def write_edge_case_export(output_dir, seed=0):
    rng = random.Random(seed)

    def sample_value(values, hot_key=None):
        return (
            hot_key
            if hot_key is not None and rng.random() < 1 / 3
            else rng.choice(values)
        )

    def generate_ids(n):
        return sorted({-(2**63), -1, 0, 2**53 + 1, *rng.sample(range(1, 10 * n), n)})

    def generate_timestamped_rows(n):
        """Yield rows in ID and timestamp order, each with a 20% chance of a random delay."""
        ids = generate_ids(n)
        timestamps = sorted(INSTANTS)
        for index, record_id in enumerate(ids):
            base_time = timestamps[index * len(timestamps) // len(ids)]
            inserted_at = (
                max(base_time, sample_value(timestamps))
                if rng.random() < 0.2
                else base_time
            )
            yield {"id": record_id, "inserted_at": inserted_at}

    def generate_prescriber():
        return {
            "prscrbr_npi": sample_value(PRESCRIBERS, hot_key=7),
            "prscrbr_last_org_name": sample_value(NAMES, hot_key="Bo"),
            "prscrbr_first_name": sample_value(NAMES, hot_key="Ann"),
            "prscrbr_city": sample_value(CITIES, hot_key="Town"),
            "prscrbr_state_abrvtn": sample_value(STATES, hot_key="AA"),
            "prscrbr_type": sample_value(SPECIALTIES, hot_key="Surgery"),
        }

    def generate_drug():
        brand, generic = sample_value(
            [(sample_value(BRANDS), sample_value(GENERICS))], hot_key=("Amox", "beta")
        )
        return {"brnd_name": brand, "gnrc_name": generic}

    def generate_totals():
        return {"tot_clms": sample_value(COUNTS), "tot_drug_cst": sample_value(COSTS)}

    claims = [
        row
        | generate_prescriber()
        | generate_drug()
        | generate_totals()
        | {"tot_day_suply": sample_value(COUNTS)}
        for row in generate_timestamped_rows(1200)
    ]
    for row in rng.sample(claims, 100):
        row.update(
            {
                column: claims[0][column]
                for column in row
                if column not in ("id", "inserted_at")
            }
        )
    flag_columns = ("opioid_drug_flag", "antbtc_drug_flag", "antpsyct_drug_flag")
    streets = [
        None,
        " ",
        "1 Main",
        "1 MAIN ",
        *(f"{number} Side" for number in range(30)),
    ]
    changes = [
        generate_totals()
        | {
            "change_id": change_id,
            "row_id": sample_value(
                [sample_value(claims[:80])["id"], 10**15], hot_key=claims[500]["id"]
            ),
            "op": sample_value(["U", "U", "D", "u", "X", None]),
            "changed_at": INSTANTS[1] + timedelta(seconds=rng.randrange(3)),
        }
        for change_id in generate_ids(400)
    ]
    prescriber_details = [
        {
            "npi": sample_value(PRESCRIBERS, hot_key=7),
            "nppes_provider_first_name": sample_value(NAMES),
            "nppes_provider_last_org_name": sample_value(NAMES),
            "nppes_provider_state": sample_value(STATES),
            "specialty_description": sample_value(SPECIALTIES),
            "drug_name": sample_value(BRANDS),
            "generic_name": sample_value([*GENERICS[:-2], "RETIRED"]),
            "total_claim_count": sample_value(COUNTS),
            "total_drug_cost": sample_value(COSTS),
            "total_claim_count_ge65": sample_value([None, sample_value(COUNTS)]),
            "ge65_suppress_flag": sample_value([None, "", "*", "#", "* "]),
            "bene_count": sample_value(COUNTS),
            "bene_count_ge65": sample_value([None, sample_value(COUNTS)]),
            "bene_count_ge65_suppress_flag": sample_value([None, "*"]),
        }
        for _ in range(300)
    ]
    cities = [
        {
            "id": city_id,
            "city": sample_value(CITIES),
            "state_code": sample_value(STATES[:-1]),
            "population": sample_value([None, 0, -900, 500]),
            "zips": sample_value(
                [None, "", " ", "11111", " 11111  22222 11111 ", "33333\t44444"]
            ),
        }
        for city_id in generate_ids(25)
    ]
    return write_export(
        output_dir,
        prescriber_drug=rng.sample(claims, len(claims)),
        drug=[
            row
            | generate_drug()
            | {column: sample_value(FLAGS) for column in flag_columns}
            for row in generate_timestamped_rows(130)
        ],
        prescriber=[
            row
            | generate_prescriber()
            | {
                "prscrbr_st1": sample_value(streets),
                "prscrbr_ent_cd": sample_value("IIOi "),
            }
            for row in generate_timestamped_rows(220)
        ],
        prescriber_detail=prescriber_details + prescriber_details[:20],
        prescriber_drug_change=changes + changes[:60],
        state_city=cities,
    )
