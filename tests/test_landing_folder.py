import os

import duckdb

from fareflow.jobs import ingest_csv
from fareflow.plans import landing
from fareflow.sources.landing import read_landing_folder
from fareflow.sources.tables import table_path


def land_files(folder: str, dest: str, max_files: int = 6) -> list[str]:
    """Write the first landed files of ``folder``'s line table back out as CSV files."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, epoch(landed_at), line_no, line FROM read_parquet('{table_path(folder, 'trip_files')}') "
        "ORDER BY file_name, line_no").fetchall()
    files: dict[str, tuple[float, list[str]]] = {}
    for name, landed, _, line in rows:
        files.setdefault(name, (landed, []))[1].append(line)
    names = sorted(files)[:max_files]
    for name in names:
        landed, lines = files[name]
        path = os.path.join(dest, name)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (landed, landed))
    return names


def test_folder_reads_back_the_line_table(spark, odd_dir, tmp_path):
    names = land_files(odd_dir, str(tmp_path))
    got = read_landing_folder(spark, str(tmp_path))
    lines = spark.read.parquet(table_path(odd_dir, "trip_files"))
    want = lines.where(lines.file_name.isin(names))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_ingest_job_matches_table_ingest(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    names = land_files(odd_dir, str(landing_dir))
    out = str(tmp_path / "out")
    for _ in range(2):  # a rerun leaves the same tables
        ingest_csv.main(["--landing", str(landing_dir), "--out", out])
    lines = spark.read.parquet(table_path(odd_dir, "trip_files"))
    lines = lines.where(lines.file_name.isin(names))
    want = landing.ingest_lines(lines)
    got = spark.read.parquet(f"{out}/trips").select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    q = spark.read.parquet(f"{out}/quarantine")
    assert sorted(q.collect()) == sorted(landing.quarantine_lines(lines).collect())


def test_csv_reader_matches_line_scan(spark, odd_dir, tmp_path):
    from fareflow.sources.csv import read_trip_csv
    names = land_files(odd_dir, str(tmp_path), max_files=4)
    got = read_trip_csv(spark, str(tmp_path))
    lines = spark.read.parquet(table_path(odd_dir, "trip_files"))
    want = landing.scan_lines(lines.where(lines.file_name.isin(names))).drop("file_name", "line_no")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, want.select(*got.columns).collect()), key=repr)
