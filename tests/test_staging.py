"""Tests for staged CSV files and records. All accounts and malformed records are synthetic."""

import csv
from contextlib import nullcontext
from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from casemart.session import settings as session_settings
from casemart.staging import parsing
from casemart.staging.csv_files import StagingArea
from casemart.staging.folders import load_csv_folder
from casemart.staging.loads import load_records, staged_rejects
from casemart.staging.records import validate_records
from casemart.warehouse.layouts import (
    DIM_ADMINS,
    DIM_COMPLAINTS,
    DIM_NEWS,
    DIM_USERS,
    NEWS_FACTS,
)
from casemart.warehouse.star import Warehouse
from casemart.warehouse.validation import LoadRefused, conform_to_schema
from tests.support import (
    RUN_DATE_NOON,
    at,
    list_data_files,
    make_dataframe,
    collect_sorted_rows,
    write_source_tables,
)

DAY = date(2024, 6, 20)
TIMESTAMP_TEXT = "2024-06-20 12:00:00.000"
FACTS_HEADER = ",".join(NEWS_FACTS.staged_schema.names)
NEWS_HEADER = "id,category,title,total_likes,created_at,updated_at,deleted_at"


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    return StagingArea(spark, str(tmp_path / "staging area"))


def read_staged_text(staging: StagingArea, path: str) -> str:
    return "".join(
        part.read_text() for part in sorted(Path(staging.root, path).glob("part-*"))
    )


def put(staging: StagingArea, name: str, text: str) -> None:
    Path(staging.root, str(DAY)).mkdir(parents=True, exist_ok=True)
    Path(staging.root, str(DAY), name).write_text(text, newline="")


def records(path_text_pairs: list[tuple[str, str]]) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "file_path": path,
            "raw_text": text,
            "is_header": text == "header",
        }
        for record_id, (path, text) in enumerate(path_text_pairs)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text('",\\\r\n\t\0 #a🚧\ufeff', max_size=6), min_size=150, max_size=150)
)
@example(['"\0', "\n\0", '""', "\r\n"])
def test_arbitrary_text_round_trips_through_staging(spark, texts):
    staging = StagingArea.at(spark, None)
    rows = [
        {"id": text, "description": text, "total_likes": n}
        for n, text in enumerate(texts)
    ]
    file = staging.write(
        DIM_COMPLAINTS, DAY, make_dataframe(spark, "complaints", *rows)
    )
    assert staging.check(file).records == len(texts)
    actual = collect_sorted_rows(
        staging.read(DIM_COMPLAINTS, file), "total_likes", "id", "description"
    )
    assert actual == [(n, text or None, text or None) for n, text in enumerate(texts)]


def test_writes_standard_csv(spark, staging):
    admin = {
        "id": 1,
        "name": ' A "B", C',
        "email": "",
        "telephone_number": "0800",
        "is_super_admin": 5,
        "created_at": at("2024-03-10 02:30:00.120"),
        "deleted_at": at("2024-06-20 00:00:00.000010"),
    }
    file = staging.write(
        DIM_ADMINS,
        DAY,
        conform_to_schema(make_dataframe(spark, "admins", admin), DIM_ADMINS.schema),
    )
    assert file.path == "2024-06-20/admins_2024-06-20.csv"
    header, record = read_staged_text(staging, file.path).splitlines()
    assert next(csv.reader([header])) == DIM_ADMINS.schema.names
    timestamps = f"2024-03-10 02:30:00.120,{TIMESTAMP_TEXT},2024-06-20 00:00:00.000010"
    assert record == f'1," A ""B"", C",,800,1,{timestamps}'


def test_empty_dataframe_writes_header_only(spark, staging):
    file = staging.write(DIM_USERS, DAY, make_dataframe(spark, "users"))
    assert (
        read_staged_text(staging, file.path) == ",".join(DIM_USERS.schema.names) + "\n"
    )
    assert staging.check(file).records == 0


def test_reexporting_a_day_overwrites_its_file(spark, staging):
    def export(*rows: dict) -> list:
        return staging.write_days(
            DIM_COMPLAINTS, make_dataframe(spark, "complaints", *rows)
        )

    files = export({"id": "a"}, {"id": "b", "updated_at": at("2024-06-21")})
    export({"id": 'two\r\n"lines"'})
    actual = collect_sorted_rows(
        staging.read(DIM_COMPLAINTS, *files), "id", "file_date"
    )
    assert actual == [("b", date(2024, 6, 21)), ('two\r\n"lines"', DAY)]
    assert sorted(path.name for path in Path(staging.root).iterdir()) == [
        str(DAY),
        "2024-06-21",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_routes_and_reads_external_single_file_csvs(staging, line_end):
    record = f'7,NA,"a,\nb",,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},'
    put(staging, f"news_{DAY}.csv", line_end.join([NEWS_HEADER, record, ""]))
    put(staging, f"news_facts_{DAY}.csv", f"header{line_end}")
    put(staging, "notes.txt", "not a table")
    news_file, facts_file = staging.files_of(DAY)
    assert (news_file.layout, facts_file.layout) == (DIM_NEWS, NEWS_FACTS)
    assert staging.check(news_file).records == 1
    actual = collect_sorted_rows(staging.read(DIM_NEWS, news_file))
    assert actual == [(7, "NA", "a,\nb", None, RUN_DATE_NOON, RUN_DATE_NOON, None, DAY)]


def test_rejects_malformed_file_with_error_counts(staging):
    lines = [
        "1,cut",
        f"1.5,a,b,0,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},",
        f"1,a,b,0,,{TIMESTAMP_TEXT},",
        f"1,a,b,0,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},,",
    ]
    put(staging, f"news_{DAY}.csv", "\n".join([NEWS_HEADER, *lines]))
    with pytest.raises(LoadRefused) as exc_info:
        staging.check(*staging.files_of(DAY))
    assert str(exc_info.value).endswith(
        "required of created_at (1), shape (2), type of id (1)"
    )


@pytest.mark.parametrize(
    ("record", "is_sound"),
    [
        ("1,2,a,3,,,", True),
        ('"1",2,"a\nb",,,,', True),
        ("1,x,,,,,", False),
        (FACTS_HEADER, False),
    ],
)
def test_validates_fact_files_with_or_without_quoting(staging, record, is_sound):
    put(staging, f"news_facts_{DAY}.csv", f"{FACTS_HEADER}\n1,1,,,,,\n{record}\n")
    with nullcontext() if is_sound else pytest.raises(LoadRefused):
        assert staging.check(*staging.files_of(DAY)).records == 2


VALID_ROW = f"7,a,b,0,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},"
MALFORMED_CSV_CASES = {
    "<html>502 Bad Gateway</html>": "bad_header",
    "": "bad_header",
    f"{VALID_ROW}\n{VALID_ROW}\n": "bad_header",
    f"\n{NEWS_HEADER}\n": "bad_header",
    f"{NEWS_HEADER.replace('title', 'id')}\n{VALID_ROW}\n": "bad_header",
    f'{NEWS_HEADER}\n1,"a"b,c"d,0,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},\n': "bad_record",
    f'{NEWS_HEADER}\n1,"a,b,0,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},\n{VALID_ROW}\n': "bad_record",
}


def test_malformed_files_are_reported_and_existing_partition_is_preserved(
    spark, staging, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    existing_df = spark.createDataFrame(
        [(1, "x", "y", 0, RUN_DATE_NOON, RUN_DATE_NOON, None)], DIM_NEWS.schema
    )
    warehouse.load(DIM_NEWS, DAY, existing_df)
    files_before = list_data_files(warehouse.root)
    for index, text in enumerate(MALFORMED_CSV_CASES):
        put(staging, f"news_{index}_{DAY}.csv", text)
    put(staging, "notes.txt", "not a table")
    put(staging, "news_facts_2024-06-19.csv", f"{FACTS_HEADER}\n1,1,,,,,\n")
    put(staging, f"news_facts_{DAY}.csv", f"{FACTS_HEADER}\n1,2,,,,,\n")

    report = collect_sorted_rows(
        load_csv_folder(spark, staging.root, warehouse.root), "file_path", "outcome"
    )
    assert [row[1] for row in report] == [
        *MALFORMED_CSV_CASES.values(),
        "superseded",
        "loaded",
        "ignored",
    ]
    assert {
        path for path in list_data_files(warehouse.root) if "dim_news" in path
    } == files_before
    assert collect_sorted_rows(warehouse.facts(NEWS_FACTS).read(), "news_id") == [(2,)]


def test_each_part_file_is_parsed_with_its_own_header(staging):
    name = f"news_{DAY}.csv"
    Path(staging.root, str(DAY), name).mkdir(parents=True)
    header = (
        '\ufeff"title",category,id,"a,b",total_likes,created_at,updated_at,deleted_at'
    )
    put(
        staging,
        f"{name}/first",
        f'{header}\r\n"t\r\n\r\nu",c,8,x,,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},\r\n\r\n',
    )
    put(staging, f"{name}/second", f"{NEWS_HEADER}\n{VALID_ROW}")
    df = staging.read(DIM_NEWS, staging.check(*staging.files_of(DAY)))
    assert collect_sorted_rows(df, "id", "category", "title") == [
        (7, "a", "b"),
        (8, "c", "t\r\n\r\nu"),
    ]

    put(staging, f"{name}/third", VALID_ROW)
    with pytest.raises(LoadRefused, match="needs a header"):
        staging.check(*staging.files_of(DAY))


def test_parses_multiline_csv_split_across_tasks(
    spark, staging, as_if_huge, monkeypatch
):
    monkeypatch.setattr(parsing, "ONE_TASK_BYTES", 0)
    titles = {
        news_id: f"{news_id}," + '\n"quoted"' * (news_id % 4) for news_id in range(200)
    }
    lines = (
        f'{n},,"{title.replace('"', '""')}",,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},'
        for n, title in titles.items()
    )
    put(staging, f"news_{DAY}.csv", "\r\n".join([NEWS_HEADER, *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        df = staging.read(DIM_NEWS, staging.check(*staging.files_of(DAY)))
        assert collect_sorted_rows(df, "id", "title") == list(titles.items())


def test_incomplete_write_is_not_treated_as_empty_file(staging):
    Path(staging.root, f"{DAY}/users_{DAY}.csv/_temporary").mkdir(parents=True)
    with pytest.raises(LoadRefused, match="never finished"):
        staging.check(*staging.files_of(DAY))


def test_rejects_table_filename_without_date(staging):
    put(staging, "users_backup.csv", "header\n")
    with pytest.raises(LoadRefused, match="users_backup.csv"):
        staging.files_of(DAY)


def test_record_is_quarantined_with_its_first_validation_error(spark, tmp_path):
    many_quotes = '""x' * 50_000
    expected_errors = {
        f'"-07","a ""b""","c\nd","",{TIMESTAMP_TEXT},"{TIMESTAMP_TEXT}",': None,
        f"9223372036854775807,,,,2024-02-29 00:00:00.000,{TIMESTAMP_TEXT},": None,
        f"9223372036854775808,,,x,,{TIMESTAMP_TEXT},": ("type", "id"),
        f"1,,, 1,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},": ("type", "total_likes"),
        f"1,,,,,{TIMESTAMP_TEXT},2024-06-20 12:00:00": ("type", "deleted_at"),
        "1,,,,,,": ("required", "created_at"),
        f"1,,,,{TIMESTAMP_TEXT},2024-06-21 00:00:00.000,": ("day", "updated_at"),
        f'1,a"b,,,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},': ("shape", None),
        f'1,"a"b,,,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},': ("shape", None),
        f'1,"open,,,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},': ("shape", None),
        f"1,a\nb,,,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},": ("shape", None),
        f"x,,,,{TIMESTAMP_TEXT},{TIMESTAMP_TEXT},,": ("shape", None),
        f'1,"{many_quotes}",,,{TIMESTAMP_TEXT},"{TIMESTAMP_TEXT}",': None,
    }
    rows = records([(f"news_{DAY}.csv", text) for text in expected_errors])
    staged_rejects(
        spark,
        write_source_tables(tmp_path / "source", staged_records=rows),
        str(tmp_path),
    )
    rejected_rows = spark.read.parquet(str(tmp_path / "staged_rejects")).collect()
    actual = {row.raw_text: (row.reason, row.column_name) for row in rejected_rows}
    assert actual == {text: error for text, error in expected_errors.items() if error}


def test_accepts_only_valid_calendar_dates(spark):
    def is_valid_date(text: str) -> bool:
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    days = [
        f"{y}-{m:02}-{d:02}"
        for y in (1900, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ]
    rows = records(
        [
            (f"news_{DAY}.csv", f"1,,,,{day} 00:00:00.000,{TIMESTAMP_TEXT},")
            for day in days
        ]
    )
    results = collect_sorted_rows(
        validate_records(make_dataframe(spark, "staged_records", *rows)),
        "record_id",
        "reason",
    )
    assert [reason is None for _, reason in results] == [
        is_valid_date(day) for day in days
    ]


def test_load_records_overwrites_clears_or_preserves_existing_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def load(*path_text_pairs: tuple[str, str]) -> list[tuple]:
        df = make_dataframe(spark, "staged_records", *records(path_text_pairs))
        return collect_sorted_rows(load_records(df, warehouse, [NEWS_FACTS, DIM_NEWS]))

    def make_record(news_id: int, day: int) -> tuple[str, str]:
        return (
            f"a/news_2024-06-{day}.csv",
            f"{news_id},,,,{TIMESTAMP_TEXT},2024-06-{day} 00:00:00.000,",
        )

    load(
        make_record(1, 17),
        make_record(2, 18),
        make_record(3, 19),
        ("a/news_facts_2024-06-19.csv", "1,4,,,,,"),
    )
    report = load(
        make_record(5, 17),
        ("b/news_2024-06-17.csv", "header"),
        make_record(6, 18),
        make_record(7, 19),
        ("a/news_2024-06-19.csv", "cut"),
        ("b/news_facts_2024-06-20.csv", "cut"),
    )
    assert [row[2:] for row in report] == [
        ("loaded", 1, 0),
        ("loaded", 1, 1),
        ("failed", 0, 0),
        ("loaded", 0, 0),
        ("failed", 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_NEWS, date.min), "id") == [(3,), (6,)]
    facts_df = warehouse.facts(NEWS_FACTS).read()
    assert collect_sorted_rows(facts_df, "news_id", "updated_at") == [
        (4, at("2024-06-19"))
    ]
