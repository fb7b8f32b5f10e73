"""The landing-folder reader over files made up for the test."""

from __future__ import annotations

from marketlake.sources.landing import read_payload_files


def test_files_become_rows_and_stray_files_do_not(spark, tmp_path):
    files = {
        "api_called=BALANCE_SHEET/ticker=000488/12.json": '{"symbol": "000488",\n "annualReports": []}',
        "api_called=TIME_SERIES_DAILY/ticker=A%3AB/7.json": '{"Meta Data": {"2. Symbol": "é"}}',
        "api_called=TIME_SERIES_DAILY/ticker=A%3AB/8.json": "",
        "api_called=TIME_SERIES_DAILY/ticker=A%3AB/notes.txt": "not a response",
        "api_called=TIME_SERIES_DAILY/ticker=A%3AB/empty.txt": "",
        "api_called=TIME_SERIES_DAILY/ticker=A%3AB/99999999999999999999.json": "{}",
    }
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    got = sorted(map(tuple, read_payload_files(spark, str(tmp_path)).collect()))
    assert got == [
        (7, "TIME_SERIES_DAILY", "A:B", "é", '{"Meta Data": {"2. Symbol": "é"}}'),
        (8, "TIME_SERIES_DAILY", "A:B", None, ""),
        (12, "BALANCE_SHEET", "000488", "000488", '{"symbol": "000488",\n "annualReports": []}'),
    ]


def test_many_small_files_are_dealt_to_few_tasks(spark, tmp_path):
    for i in range(400):
        folder = tmp_path / f"api_called=BALANCE_SHEET/ticker=T{i % 50}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.json").write_text(f'{{"symbol": "T{i % 50}"}}' if i % 7 else "")
    rows = read_payload_files(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = {r.response_id: (r.ticker, r.payload_symbol) for r in rows.collect()}
    assert found == {i: (f"T{i % 50}", f"T{i % 50}" if i % 7 else None) for i in range(400)}


def test_pattern_of_folders_gives_the_same_rows(spark, tmp_path):
    for name, text in {"ticker=00%25A/1.json": "{}", "ticker=B/2.json": "", "ticker=__HIVE_DEFAULT_PARTITION__/3.json": "[]"}.items():
        path = tmp_path / "landed" / "api_called=BALANCE_SHEET" / name
        path.parent.mkdir(parents=True)
        path.write_text(text)
    by_folder, by_pattern = (sorted(map(tuple, read_payload_files(spark, f"{tmp_path}/{root}").collect())) for root in ("landed", "lande?"))
    assert by_folder == by_pattern
    assert [r[2] for r in by_folder] == ["00%A", "B", None]
