"""Merged providers and cleaned spellings equal plain Python versions of the rules."""

from collections import Counter

import pandas as pd

from foodflow.plans import cleaning
from foodflow.schemas import COMPLETED, FOOD_TYPES, MEAL_TYPES, TABLES
from foodflow.sources.store import write_scratch
from foodflow.sources.tables import Source

FIXED = {x.lower(): x for x in [COMPLETED, *FOOD_TYPES, *MEAL_TYPES]}


def read(folder):
    return {name: pd.read_parquet(f"{folder}/{name}.parquet") for name in TABLES}


def some(value):
    return None if pd.isna(value) else value


def test_merged_providers(spark, sf0001):
    tables = read(sf0001)
    rows = tables["providers"].sort_values("provider_id").to_dict("records")
    group = {r["provider_id"]: r["provider_id"] for r in rows}
    seen = {}
    for _ in rows:  # as often as a chain can be long
        for r in rows:
            contact, name, address = (some(r[c]) and r[c].strip().lower() for c in ("contact", "name", "address"))
            for link in [("c", contact)] * (contact is not None) + [("n", name, address)] * (None not in (name, address)):
                group[r["provider_id"]] = seen[link] = min(group[r["provider_id"]], seen.get(link, group[r["provider_id"]]))
    want = {}
    for r in rows:
        kept = want.setdefault(group[r["provider_id"]], {"merged_ids": []})
        if r["provider_id"] != group[r["provider_id"]]:
            kept["merged_ids"].append(r["provider_id"])
        for c in ("name", "type", "address", "city", "contact"):
            kept[c] = some(r[c]) if kept.get(c) is None else kept[c]
    listings = tables["food_listings"]
    counted = listings.groupby(listings["provider_id"].map(group))["quantity"].agg(["size", "sum"])
    got = {r["provider_id"]: r.asDict() for r in cleaning.merge_duplicate_providers(spark, sf0001).collect()}
    assert got.keys() == want.keys() and any(w["merged_ids"] for w in want.values())
    for key, row in want.items():
        assert {c: got[key][c] for c in row} == row
        assert got[key]["n_listings"] == (counted["size"].get(key, 0))
        assert (got[key]["listed_quantity"] or 0) == counted["sum"].get(key, 0)


def test_one_spelling_per_value(spark, sf0001):
    tables = read(sf0001)
    counts, want = {}, set()
    for table, columns in cleaning.DOMAINS.items():
        for column, domain in columns.items():
            for value in tables[table][column].dropna():
                counts.setdefault((domain, value.strip().lower()), Counter())[value.strip()] += 1
    for table, columns in cleaning.DOMAINS.items():
        for column, domain in columns.items():
            for key, value in zip(tables[table].iloc[:, 0], tables[table][column]):
                if some(value) is None:
                    continue
                alike = value.strip().lower()
                fixed = FIXED.get(alike) if domain in cleaning.FIXED_SPELLINGS else None
                new = fixed or min(counts[domain, alike].items(), key=lambda x: (-x[1], x[0]))[0]
                if new != value:
                    want.add((table, key, column, value, new))
    got = [tuple(r) for r in cleaning.clean_text_columns(spark, sf0001).collect()]
    assert len(got) == len(want) and set(got) == want


def test_cleaned_tables_keep_their_rows_and_need_no_more_cleaning(spark, sf0001, monkeypatch):
    written, publish = {}, cleaning.publish
    monkeypatch.setattr(cleaning, "publish", lambda df, name, *inputs: written.setdefault(name, publish(df, name, *inputs)))
    cleaning.clean_text_columns(spark, sf0001)
    cleaned = Source(spark, frames={name: written[f"clean_{name}"] for name in TABLES})
    for name in TABLES:
        assert cleaned.table(name).count() == Source(spark, sf0001).table(name).count()
    assert cleaning.respellings(cleaned).isEmpty()


def test_city_report_on_cleaned_tables(spark):
    """Made-up rows: one city in three spellings, and a shop registered twice."""
    listing = lambda i, quantity, provider, location: (i, "Rice", quantity, None, provider, "Shop", location, "Vegan", "Lunch")
    rows = {
        "providers": [(1, "P", "Shop", "1 Way", "Ellby", "5"), (2, "P", "shop", "1 way", " ELLBY", "5"), (3, "Q", "Shop", None, None, None)],
        "receivers": [(1, "Ann", "NGO", "Ellby", "a"), (2, "Bob", "NGO", "Orton", "b")],
        "food_listings": [listing(1, 10, 1, "Ellby"), listing(2, 4, 2, "ellby "), listing(3, None, 3, None), listing(4, 7, 2, "Ellby")],
        "claims": [(1, 1, 1, "completed ", None), (2, 1, 2, "Completed", None), (3, 2, 1, "Pending", None), (4, 99, 1, "Completed", None)],
    }
    source = Source(spark, None, {name: write_scratch(spark.createDataFrame(r, TABLES[name]), "made-up") for name, r in rows.items()})
    got = {r.city: tuple(r)[1:] for r in cleaning.clean_city_report(source).collect()}
    assert got == {"Ellby": (1, 1, 3, 21, 2, 11), "Orton": (0, 1, 0, None, 0, None), None: (1, 0, 1, None, 0, None)}
