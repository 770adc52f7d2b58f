"""Small payroll tables in which nearly every value is an edge case.

All people, records and deliberately malformed lines are synthetic test data.
"""

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq

from tableferry.session import create_local_dataframe

EMPLOYEE_SCHEMA = (
    "emp_no bigint, birth_date date, first_name string, last_name string, gender string,"
    " hire_date date"
)
FEED_SCHEMA = "src_timestamp string, src_date string, keycol string, valuecol string, row_hash string"
LINES_SCHEMA = "file_name string, line_no bigint, dataset string, line_text string"
SALES_TABLES = "region nation customer supplier part orders lineitem events".split()
SCHEMAS = {
    "employees": EMPLOYEE_SCHEMA,
    "dw_employees": EMPLOYEE_SCHEMA,
    "departments": "dept_no string, dept_name string, division string",
    "pay_lines": (
        "line_id bigint, emp_no bigint, dept_no string, work_date timestamp_ntz, pay_code string,"
        " work_hours double, amount decimal(12,2), note string, updated_at timestamp_ntz,"
        " extract_date date, task_id string"
    ),
    "dw_pay_lines": (
        "line_id bigint, extract_date date, emp_no bigint, pay_code string, work_date date,"
        " amount decimal(12,2), updated_at timestamp_ntz, batch_id string"
    ),
    "keyed_feed": f"{FEED_SCHEMA}, extract_date date",
    "dw_keyed_feed": f"{FEED_SCHEMA}, load_date date",
    "hire_staging": (
        "row_id bigint, dataset string, emp_no string, birth_date string, first_name string,"
        " last_name string, gender string, hire_date string, salary string, active string"
    ),
    "csv_lines": LINES_SCHEMA,
    "json_lines": LINES_SCHEMA,
    "employee_profiles": (
        "emp_no bigint, export_date date, manager_no bigint,"
        " address struct<street:string,city:string,postcode:string>, skills array<string>,"
        " assignments array<struct<dept_no:string,share_pct:int>>"
    ),
    **dict.fromkeys(SALES_TABLES, "id bigint, label string, price double"),
}

IDS = [
    -(2**63),
    -7,
    0,
    10001,
    14999,
    15000,
    18000,
    18001,
    2**53,
    2**53 + 1,
    2**63 - 2,
    2**63 - 1,
]
NAMES = [
    "",
    " ",
    "Ann",
    "ANN",
    "Ann ",
    "O'Hara",
    'A "B", C',
    "Ren\u00e9",
    "Rene\u0301",
    "🙂" * 14,
]
TEXTS = [
    None,
    *NAMES,
    "NULL",
    "N",
    "1:a",
    "a\nb",
    "a\r\nb\r",
    'a\\"b\\',
    "#x",
    "\tz" * 20_000,
]
KEYS = [None, "", "k", "K", "k ", "ka", "\uffff", "🙂"]
DEPARTMENTS = [None, "d001", "d002", "d003", "D001", "d001 ", "d999"]
CODES = [None, "", "REG", "reg", "REG ", "ADJ$1"]
AMOUNTS = [
    None,
    *map(Decimal, ["-9999999999.99", "-0.01", "0", "99.99", "100", "9999999999.99"]),
]
BIRTHDAYS = [dt.date(1900, 1, 1), dt.date(1969, 12, 31), dt.date(2000, 2, 29)]
EXTRACT_DATES = [
    dt.date(2024, 2, 29),
    *(dt.date(2024, 3, day) for day in (5, 12, 21, 22, 25)),
]
LOAD_DATES = [
    dt.date(2024, 1, 31),
    dt.date(2024, 2, 1),
    dt.date(2024, 2, 29),
    dt.date(2024, 3, 1),
]
# 2024-03-10 02:30 does not exist in New York: it falls in the daylight saving time (DST) gap.
TIMESTAMPS = [
    None,
    dt.datetime(2024, 3, 10, 2, 30),
    dt.datetime(2024, 3, 18, 23, 59, 59, 999999),
    dt.datetime(2024, 3, 19),
    dt.datetime(2024, 3, 21, 23, 59, 59, 999999),
]
TIMESTAMP_TEXTS = [
    None,
    "",
    "2024/03/10 02:30:00",
    "2024/02/30 10:00:00",
    "2024/03/01 24:00:00",
]
DATE_TEXTS = [
    None,
    "",
    "01/02/1990",
    "13/02/1990",
    "02/13/1990",
    "1990-02-01",
    "1/2/1990",
]
DATE_TEXTS += ["29/02/2023", " 01/02/1990", "01/02/1990\n", "1990/02/01"]
NUMBER_TEXTS = [
    None,
    "",
    "7",
    " 7\t",
    "+7",
    "007",
    "7.0",
    "7.9",
    "-0.005",
    "7x",
    "٧",
    "10001",
]
NUMBER_TEXTS += ["99999999.995", str(2**63 - 1), str(2**63), "1 000", "NaN"]
BOOLEAN_TEXTS = [None, "", "Y", " no ", "TRUE", "0", "2", "on"]
CSV_TEXTS = [
    "src_timestamp,src_date,keycol,valuecol",
    "",
    "   ",
    ",,,",
    '"","","",""',
    "2024/03/10 02:30:00,29/02/2024,k,v",
    ' 2024/03/10 02:30:00,30/02/2024, k ,"a,""b"""',
    'x,y,back\\slash,"ends\\"',
    "#1,2,NULL,null",
    "a,b,c",
    "a,b,c,d,",
    'a,b,"c,d"',
    "a,b,c," + "🙂" * 20_000,
]
JSON_TEXTS = [
    "",
    " ",
    "{}",
    "[]",
    '[{"emp_no": 1}]',
    "null",
    "not json",
    '{"emp_no": 1',
    '{"emp_no": 1}{"emp_no": 2}',
    "{'emp_no': 1}",
    '{"emp_no": "1"}',
    '{"emp_no": 1.0}',
    '{"emp_no": null, "work_hours": true}',
    '{"work_hours": "NaN"}',
    ' {"work_hours": 8, "EMP_NO": 5, "payCode": "x", "tags": [1], "device": null} ',
    '{"emp_no": 9223372036854775807, "work_hours": 1e1, "pay_code": "\\u00e9\\n\\"}"}',
    '{"work_date": "2024/03/10 02:30:00", "device": {"firmware": 2, "site": ""}}',
    '{"work_date": "2024/3/10 02:30:00", "device": {}, "": 0, "a.b": -0.5}',
]
ADDRESSES = [None, {}, {"street": ""}, {"city": ""}]
SKILLS = [None, [], [None], [""], ["a", "b"], ["b", "a"], ["ab"]]
ASSIGNMENTS = [None, [], [None], [{}], [{"dept_no": "d001", "share_pct": 60}, None, {}]]


def make_edge_case_rows():
    """Generate deterministic rows that satisfy each table's constraints, keyed by table name."""
    rng = random.Random(7)

    def random_values(*pools):
        return tuple(rng.choice(pool) for pool in pools)

    def with_duplicates(rows):
        duplicated = [row for row in rows for _ in range(rng.choice([1, 1, 2, 3]))]
        return rng.sample(duplicated, len(duplicated))

    def sample(values, fraction=0.5):
        return [value for value in values if rng.random() < fraction]

    def make_line_rows(texts):
        sources = [("b.txt", "north"), ("a.txt", "north"), ("c.txt", "No/rth, 07 ")]
        return [
            (file_name, line_no, dataset, text)
            for file_name, dataset in sources
            for line_no, text in enumerate(with_duplicates(sample(texts, 0.8)), start=1)
        ]

    employee_pools = BIRTHDAYS, NAMES, NAMES, ["F", "f", "", " "], BIRTHDAYS
    employees = [
        (emp_no, *random_values(*employee_pools))
        for emp_no in [*IDS, *range(20_000, 20_020)]
    ]
    mismatched_employees = [
        random_values([None, 5, *IDS], *([None, *pool] for pool in employee_pools))
        for _ in range(15)
    ]

    pay_lines = [
        (
            line_id,
            *random_values(
                [None, 5, *IDS],
                DEPARTMENTS,
                TIMESTAMPS,
                CODES,
                [None, 0.1, -0.0, 1e300],
                AMOUNTS,
            ),
            *random_values(TEXTS, TIMESTAMPS),
            day,
            f"T{day:%Y%m%d}-{rng.randint(1, 3)}",
        )
        for line_id in [*IDS, *range(100, 130)]
        for day in sample(EXTRACT_DATES, 0.3)
    ]
    batch_ids = [
        None,
        "",
        "B20240312-2",
        "B20240312-2-rerun",
        "B20240321-3",
        "B20240321-3 ",
    ]
    dw_pay_lines = [
        (
            line_id,
            day,
            emp_no,
            pay_code,
            work_date and work_date.date(),
            amount,
            updated_at,
            *random_values(batch_ids),
        )
        for line_id, emp_no, _, work_date, pay_code, _, amount, _, updated_at, day, _ in with_duplicates(
            sample(pay_lines)
        )
        if day <= dt.date(2024, 3, 21)
    ]

    versions = [
        (
            *random_values(TIMESTAMP_TEXTS, DATE_TEXTS),
            key,
            *random_values(TEXTS),
            f"{hash_prefix}{key_index}",
        )
        for key_index, key in enumerate([*KEYS, *"uvwxyz"])
        for hash_prefix in ["a", "B", "\uffff", "🙂"]
    ]
    feed_dates = [dt.date(2024, 3, day) for day in (22, 23, 25, 26)]
    datasets = ["north", "west", "agency", "West", "a, b/c ", ""]
    valid_hire_pools = (
        ["north"],
        ["7", "8", "10001"],
        ["01/02/1990"],
        NAMES,
        NAMES,
        ["F"],
        ["02/03/2020"],
    )
    edge_case_hire_pools = (
        datasets,
        NUMBER_TEXTS,
        DATE_TEXTS,
        TEXTS,
        TEXTS,
        [None, "", "F", "FF"],
        DATE_TEXTS,
    )
    hires = [
        random_values(
            *map(
                rng.choice,
                zip(valid_hire_pools, valid_hire_pools, edge_case_hire_pools),
            )
        )
        for _ in range(300)
    ]
    employee_ids = [*IDS, *range(1, 20)]

    return {
        "employees": employees,
        "dw_employees": with_duplicates(
            [*sample(employees, 0.7), *mismatched_employees, (None,) * 6]
        ),
        "departments": [("d001", "Pay", "A"), ("d002", "Pay", None), ("d003", "", "a")],
        "pay_lines": with_duplicates(pay_lines),
        "dw_pay_lines": dw_pay_lines,
        "keyed_feed": with_duplicates(
            [(*v, d) for v in versions[:-4] for d in sample(feed_dates, 0.35)]
        ),
        "dw_keyed_feed": with_duplicates(
            [(*v, d) for v in versions for d in sample(LOAD_DATES, 0.25) if v[2] != "u"]
        ),
        "hire_staging": [
            (2**63 - 1 - n, *hire, *random_values(NUMBER_TEXTS, BOOLEAN_TEXTS))
            for n, hire in enumerate(hires)
        ],
        "csv_lines": make_line_rows(CSV_TEXTS),
        "json_lines": make_line_rows(JSON_TEXTS),
        "employee_profiles": with_duplicates(
            [
                (emp_no, dt.date(2024, 3, day), *rng.choice(profiles))
                for emp_no in employee_ids
                for manager_ids in [[None, 99, emp_no, *rng.sample(employee_ids, 6)]]
                for profiles in [
                    [
                        random_values(manager_ids, ADDRESSES, SKILLS, ASSIGNMENTS)
                        for _ in range(2)
                    ]
                ]
                for day in sample([14, 21, 28], 0.85)
            ]
        ),
        **dict.fromkeys(
            SALES_TABLES, [(1, "", float("nan")), (1, None, None), (None, "a", 0.5)]
        ),
    }


def write_edge_case_tables(spark, folder, empty=False):
    """Write each table to ``<name>.parquet``. If ``empty`` is true, write only the schema."""
    for name, rows in make_edge_case_rows().items():
        df = create_local_dataframe(spark, [] if empty else rows, SCHEMAS[name])
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return folder
