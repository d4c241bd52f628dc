"""Export files on disk: numbered lines, and the job that keeps a warehouse up to date from them."""

import pytest

from starmart.operators.marts import MART_NAMES
from starmart.operators.star import STAR_TABLES
from starmart.plans import export_refresh, jobs, warehouse
from starmart.schema import RECORD_FIELDS
from starmart.sources.csv_files import list_files, read_lines
from starmart.sources.landing import read_landing, read_table
from starmart.sources.tables import read_stored
from tests.helpers import assert_same_rows

NAMES = ["b (3) é%+.csv", "a[1].csv", "c.csv"]


def record(k, name="Toy"):
    """A made-up sale record as one CSV line; the name may hold quotes and newlines."""
    fields = {"id": str(k), "product_name": f'"{name}"', "sale_date": f"{k % 12 + 1}/5/2022", "sale_total_price": "2.5",
              "sale_quantity": "1", "customer_email": f"c{k % 7}@example.com", "product_price": str(k)}
    return ",".join(fields.get(f, "") for f in RECORD_FIELDS)


def write(folder, name, records, end="\n"):
    text = end.join([",".join(RECORD_FIELDS), *records])
    (folder / name).write_bytes(text.encode())


@pytest.fixture
def small_splits(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in kept:
        spark.conf.set(k, "1000")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_lines_of_divided_files_are_numbered(spark, tmp_path, small_splits):
    lines = {name: [f"{name} ü {k}" * (k % 5) for k in range(700 * i + 1)] for i, name in enumerate(NAMES)}
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, own in lines.items():
        (folder / name).write_bytes(("\r\n" if name == "c.csv" else "\n").join([f"head {name}", *own, "end"]).encode())
    (folder / "empty.csv").write_bytes(b"")
    (folder / "other.txt").write_bytes(b"left alone")
    files = list_files(spark, str(folder)).collect()
    assert sorted(f.file_name for f in files) == sorted(NAMES)
    got = read_lines(spark, [f.path for f in files], str(tmp_path / "root"))
    stored = spark.read.parquet(str(tmp_path / "root" / "export_lines"))
    assert stored.where("file_name = 'c.csv'").select("part").distinct().count() > 5
    assert sorted(map(tuple, got.collect())) == sorted(
        (name, k, line) for name, own in lines.items() for k, line in enumerate([f"head {name}", *own, "end"], 1)
    )


def test_each_run_equals_a_clean_refresh(spark, tmp_path):
    folder, root = tmp_path / "exports", str(tmp_path / "warehouse")
    folder.mkdir()
    assert export_refresh.refresh_from_exports(spark, str(folder), root).collect() == []
    write(folder, NAMES[0], [record(k) for k in range(5)])
    write(folder, NAMES[1], [record(k, 'Ball ""x""\nred, wide') for k in range(5, 9)])
    write(folder, "damaged.csv", [record(1), "too,few"])
    (tmp_path / "order.txt").write_text("\n".join(NAMES[:2]))

    def check(expected_ids):
        fact = read_stored(spark, root, "fact_sales")
        landing = read_landing(spark, f"{root}/landing")
        ids = {r.raw_id: r.id for r in landing.select("raw_id", "id").collect()}
        assert [ids[k] for k in sorted(ids)] == expected_ids and sorted(ids) == list(range(1, len(ids) + 1))
        assert fact.count() == len(ids)
        clean = str(tmp_path / f"clean{len(ids)}")
        warehouse.refresh_warehouse(spark, landing, clean)
        for name in (*STAR_TABLES, *MART_NAMES):
            assert_same_rows(read_stored(spark, root, name).collect(), read_stored(spark, clean, name).collect())

    arguments = ["--exports", str(folder), "--warehouse", root, "--order", str(tmp_path / "order.txt")]
    export_refresh.main(arguments)
    check([str(k) for k in range(9)])
    write(folder, NAMES[2], [record(k, "Toy") for k in range(20, 24)], "\r\n")
    write(folder, "damaged.csv", [record(50)])
    export_refresh.main(arguments)
    check([str(k) for k in (*range(9), *range(20, 24), 50)])
    # A run that stopped after it had loaded files: the next one merges what the star lacks.
    write(folder, "d.csv", [record(60)])
    export_refresh.load_new_files(spark, str(folder), root)
    export_refresh.main(arguments)
    export_refresh.main(arguments)
    check([str(k) for k in (*range(9), *range(20, 24), 50, 60)])


def test_files_on_disk_load_like_their_table_of_lines(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "csv_inbox_lines").orderBy("file_order", "line_no").collect()
    files = {}
    for row in lines:
        files.setdefault(row.file_name, []).append(row.line)
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, own in files.items():
        (folder / name).write_bytes("\n".join(own).encode())
    (tmp_path / "order.txt").write_text("\n".join(files))
    root = str(tmp_path / "warehouse")
    export_refresh.refresh_from_exports(spark, str(folder), root, str(tmp_path / "order.txt"))
    assert_same_rows(
        read_stored(spark, root, "sales_by_products").collect(), jobs.export_files_to_marts(spark, sf0001).collect()
    )
