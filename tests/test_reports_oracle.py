"""Reports and data-quality jobs equal their plain-SQL statements run in DuckDB."""

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from foodflow.plans import quality, statement_sql, reports

REPORTS = [
    "listing_claim_summary", "receiver_claim_summary", "provider_scorecard", "claim_facts",
    "available_listings_as_of", "expired_unclaimed_as_of", "expiry_calendar", "city_supply_demand",
    "daily_claims_by_status", "late_claims_detail", "late_claims_by_location", "provider_receiver_flows",
    "receiver_type_city_claims", "claim_hour_profile", "monthly_status_trend", "rolling_weekly_completions",
    "status_by_food_type", "completed_claim_lead_time", "receiver_monthly_retention", "provider_expiry_waste_share",
    "location_weekly_waste",
]
QUALITY = [
    "orphan_references", "denormalised_mismatches", "multiply_completed_listings", "repeat_receiver_claims",
    "status_values_report", "city_spelling_variants", "table_key_violations",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS + QUALITY)
def test_report_matches_sql(spark, data_dir, name, folder_name):
    folder = str(data_dir / folder_name)
    mod = reports if name in REPORTS else quality
    got = rows_of_spark(getattr(mod, name)(spark, folder))
    want = rows_of_duck(duck(folder), statement_sql(name))
    assert_same_rows(got, want)
