"""CSV files become tables under the rules for feeds."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from foodflow.plans.imports import import_csv_folder
from foodflow.sources.csv_files import read_csv_lines
from foodflow.sources.tables import table_path

# Made-up files. The second provider's address runs over two lines; one claim has no listing, one a bad number.
FILES = {
    "providers": 'Provider_ID,Name,Type,Address,City,Contact\n1,"Corner ""Best"" Shop",Shop,"1 Mill Way\nFloor 2", Ellby ,NA\n2,,Shop,,,\n',
    "receivers": "Receiver_ID,Name,Type,City,Contact\n7,Food Bank,NGO,Ellby,555\n",
    "food_listings": "Food_ID,Food_Name,Quantity,Expiry_Date,Provider_ID,Provider_Type,Location,Food_Type,Meal_Type\n"
    "5,Rice,3,7/1/2026,1,Shop,Ellby,Vegan,Lunch\n",
    "claims": "Claim_ID,Food_ID,Receiver_ID,Status,Timestamp\n1,5,7,Completed,6/30/2026 9:05\n2,99,,Pending,\nten,5,7,Pending,\n1,5,7,Cancelled,\n",
}


def test_import_keeps_text_and_reports_bad_lines(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}_data.csv").write_text(text)
    out = str(tmp_path / "tables")
    rows = {r.claim_id: r for r in import_csv_folder(spark, str(tmp_path), out).collect()}
    assert rows.keys() == {1, 2}
    assert (rows[1].status, rows[1].timestamp, rows[1].quantity) == ("Completed", dt.datetime(2026, 6, 30, 9, 5), 3)
    assert (rows[1].provider_name, rows[1].provider_address) == ('Corner "Best" Shop', "1 Mill Way\nFloor 2")
    assert rows[1].provider_contact is None and rows[1].receiver_city == "Ellby"
    assert rows[2].food_name is None and rows[2].receiver_name is None
    assert spark.read.parquet(table_path(out, "providers")).where("city = ' Ellby '").count() == 1
    rejects = spark.read.parquet(table_path(out, "rejects")).collect()
    assert {(r.feed, r.line_no, *r.reasons) for r in rejects} == {("claims", 4, "bad_number"), ("claims", 5, "duplicate_key")}


@pytest.fixture
def small_pieces(spark):
    """Files are read in pieces of 4 kB."""
    sizes = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_are_numbered_across_pieces_of_a_file(spark, tmp_path, small_pieces):
    (tmp_path / "t.csv").write_text("a,b\n" + "".join(f"{i},x\n" for i in range(2, 5000)))
    lines = read_csv_lines(spark, str(tmp_path / "t.csv"), ["a"])
    assert lines.count() == 4998 and lines.where("line_no != a").isEmpty()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_over_several_lines_are_read_in_pieces(spark, tmp_path, small_pieces, end):
    """Made-up texts with breaks, quotes and commas, one of them longer than two pieces, in two files."""
    rng = random.Random(4)
    want = set()
    for name in "xy":
        texts = ["".join(rng.choices(["a", "é", ",", '"', "\n", "\n\n", " ", "\r\n", "b c"], k=rng.randrange(12))) for _ in range(3000)]
        texts[1500] = "long, line\n" * 900
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            out = csv.writer(file, lineterminator=end, quoting=csv.QUOTE_NONNUMERIC)
            out.writerow(["No", "Text", "Last"])
            for k, text in enumerate(texts):
                out.writerow([k, text, "z"])
                file.write(end * (k % 7 == 0))
        want |= {(name, k + 2, str(k), text or None, "z") for k, text in enumerate(texts)}
    lines = read_csv_lines(spark, str(tmp_path), ["last", "text", "no"])
    assert lines.count() == 6000
    assert {(r.source_file[-5], r.line_no, r.no, r.text, r.last) for r in lines.collect()} == want
    whole = spark.read.csv(str(tmp_path), header=True, quote='"', escape='"', multiLine=True)
    unified = lambda frame: frame.select("no", F.replace("text", F.lit("\r\n"), F.lit("\n")), "last")  # that reader may change breaks within texts
    assert unified(lines).exceptAll(unified(whole)).isEmpty()
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
