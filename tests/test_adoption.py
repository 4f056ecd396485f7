"""Adopting exports. All of them are made up for the tests, the faulty ones too."""

import random

import pytest

from eventmart.model import DIM_USERS, FACTS, STAGING
from eventmart.plans import marts
from eventmart.plans.adoption import import_tables
from eventmart.sources.csv_exports import read_csv
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_input_df,
    make_staging_row,
    values,
)


@pytest.fixture
def export(tmp_path):
    csv_by_table = {
        "stg_logs": "load_ts,timestamp,user_id,action_type,device,location,is_processed\n"
        '2024-03-10 00:00:00,2024-03-10 02:30:00.25, ann ,click,"",,f\n'
        '2024-03-10 00:00:00,2024-03-10 00:00:00,null,click,"a,""b""\r\n\\",C:\\,\n',
        "dim_users": "user_id,user_key\nnull,8589934592\n",
        "dim_actions": "action_key,action_type\n",
        "fact_user_actions": "fact_key,user_key,action_key,event_timestamp,device,location\n"
        "7,1,1,2024-03-10 00:00:00,,\n",
    }
    (tmp_path / "export").mkdir()
    for name, text in csv_by_table.items():
        (tmp_path / "export" / f"{name}.csv").write_bytes(text.encode())
    return tmp_path / "export"


def test_incremental_load_continues_from_imported_csv(warehouse, export):
    assert [import_tables(warehouse, str(export)) for _ in range(2)] == [True, False]
    assert_same_rows(
        warehouse.read(STAGING).select(
            "user_id", "event_timestamp", "device", "location", "is_processed"
        ),
        [
            (" ann ", timestamp_at(hours=2.5, seconds=0.25), "", None, False),
            ("null", timestamp_at(), 'a,"b"\r\n\\', "C:\\", None),
        ],
    )
    assert marts.load_marts(warehouse)["new_facts"] == 1
    assert min(values(warehouse.read(DIM_USERS), "user_key")) == 2**33
    assert min(values(warehouse.read(FACTS), "fact_key")) == 7


def test_parquet_import_accepts_timestamp_column_alias(spark, warehouse, export):
    staging_df = make_input_df(spark, STAGING, [make_staging_row()]).withColumnRenamed(
        "event_timestamp", "timestamp"
    )
    staging_df.write.parquet(str(export / "stg_logs.parquet"))
    import_tables(warehouse, str(export))
    assert values(warehouse.read(STAGING), "event_timestamp") == [timestamp_at()]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("user_key\n1\n", "lacks the columns user_id"),
        ("user_key,user_id\none,ann\n", "user_key is no bigint: one"),
    ],
)
def test_invalid_export_is_rejected_without_commit(warehouse, export, text, message):
    (export / "dim_users.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        import_tables(warehouse, str(export))
    assert warehouse.latest_version() == 0


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "null",
        *(
            "".join(rng.choices('",\n\r\\ \t#aé🔑', k=rng.randrange(6)))
            for _ in range(3000)
        ),
    ]

    def to_csv_field(text: str | None) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if text == "" or set(text or "") & set('",\n\r')
            else text or ""
        )

    lines = [
        "user_key,user_id",
        *(f"{key},{to_csv_field(text)}" for key, text in enumerate(texts)),
    ]
    (tmp_path / "users").write_bytes("".join(f"{line}\n" for line in lines).encode())
    assert_same_rows(
        read_csv(spark, str(tmp_path / "users")),
        [(str(key), text) for key, text in enumerate(texts)],
    )
