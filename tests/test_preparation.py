from __future__ import annotations

from marketloom.customers.prepare import CustomerCleaner, prepare_customers
from marketloom.customers.queries import customers_scaled_features
from marketloom.leads.features import LeadEncoder
from marketloom.leads.prepare import LeadCleaner, PreparedLeads
from marketloom.leads.queries import leads_feature_matrix
from marketloom.operators.scaling import Scaler
from marketloom.ratings.prepare import prepare_ratings
from marketloom.sources.tables import get_schema_ddl, read_table
from tests.support import assert_same_rows


def test_prepare_customers_with_missing_columns_and_custom_reference_year(spark):
    rows = [
        (1, 1990, None, "31-12-2029", 10.0, 1),
        (2, 1990, 100.0, None, None, 0),
        (3, 1899, 300.0, None, 1.0, 0),
    ]
    schema = "customer_id long, year_birth int, income double, dt_customer string, mnt_wines double, kidhome int"
    prepared_df = prepare_customers(
        spark.createDataFrame(rows, schema), reference_year=2030
    )
    actual = prepared_df.select(
        "income", "age", "tenure", "total_spending", "total_purchases", "has_children"
    ).collect()
    assert sorted(actual) == [(100, 40, None, 0, 0, 0), (200, 40, 1, 10, 0, 1)]


def test_reloaded_preprocessors_reproduce_original_features(
    spark, odd_tables, tmp_path
):
    scaled_df = customers_scaled_features(spark, odd_tables, f"{tmp_path}/customers")
    cleaner = CustomerCleaner.load(spark, f"{tmp_path}/customers/cleaner")
    subset_df = cleaner.prepare(
        read_table(spark, odd_tables, "customer_profiles").filter("customer_id > 1500")
    )
    rescaled_df = Scaler.load(spark, f"{tmp_path}/customers/scaler").transform(
        subset_df, ["customer_id"]
    )
    assert_same_rows(rescaled_df, scaled_df.filter("customer_id > 1500"), tolerance=0)

    features_df = leads_feature_matrix(
        spark, odd_tables, model_path=f"{tmp_path}/leads"
    )
    subset_df = (
        read_table(spark, odd_tables, "leads")
        .filter("lead_id > 'Z'")
        .distinct()
        .selectExpr("*", "NULL AS is_test")
    )
    cleaned_df = LeadCleaner.load(spark, f"{tmp_path}/leads/cleaner").clean(subset_df)
    encoded_df = LeadEncoder.load(spark, f"{tmp_path}/leads/encoder").long_form(
        cleaned_df
    )
    assert_same_rows(
        encoded_df.drop("is_test"),
        features_df.filter("lead_id > 'Z'").drop("is_test"),
        tolerance=0,
    )


def test_lead_split_is_independent_of_row_order_duplicates_and_size(
    spark, tables, both_routes
):
    leads_df = read_table(spark, tables, "leads")
    shuffled_df = leads_df.union(leads_df.filter("age > 40")).repartition(7, "age")
    assert_same_rows(
        PreparedLeads.of(shuffled_df).leads.df, PreparedLeads.of(leads_df).leads.df
    )


def test_lead_bounds_can_be_fitted_on_training_set_only(spark, tables):
    leads_df = read_table(spark, tables, "leads")
    prepared = PreparedLeads.of(leads_df, test_share=0.5, fit_on_training=True)
    train_df = leads_df.join(
        prepared.leads.df.filter("NOT is_test"), "lead_id", "left_semi"
    )
    assert (
        prepared.cleaner
        == PreparedLeads.of(train_df).cleaner
        != PreparedLeads.of(leads_df).cleaner
    )


def test_encoder_can_keep_first_category_and_encodes_unseen_categories_as_zeros(
    spark, tables
):
    prepared_df = PreparedLeads.of(read_table(spark, tables, "leads")).leads.df
    drop_first_encoder = LeadEncoder.fit(prepared_df)
    keep_first_encoder = LeadEncoder.fit(prepared_df, keep_first=True)
    assert len(keep_first_encoder.names) == len(drop_first_encoder.names) + 3

    def sum_occupation_flags(leads_df) -> set:
        flags_df = keep_first_encoder.long_form(leads_df).filter(
            "startswith(feature, 'current_occupation')"
        )
        return {
            row[1] for row in flags_df.groupBy("lead_id").sum("feature_value").collect()
        }

    assert sum_occupation_flags(prepared_df) == {1}
    unseen_category_df = prepared_df.selectExpr(
        "* EXCEPT (current_occupation)", "'Pilot' AS current_occupation"
    )
    assert sum_occupation_flags(unseen_category_df) == {0}


def test_rating_min_count_filters_are_applied_once_each(spark, both_routes):
    rows = [
        ("a", "p", 5.0, 1),
        ("a", "p", 1.0, 2),
        ("a", "q", 4.0, 1),
        ("b", "p", 3.0, None),
        ("b", "r", 2.0, 1),
    ]
    rows += [("c", "q", 5.0, 1), ("c", "q", 5.0, 1), ("c", "r", 6.0, 1)]
    prepared = prepare_ratings(
        spark.createDataFrame(rows, get_schema_ddl("ratings")),
        min_user=2,
        min_product=2,
        test_share=1,
    )
    assert sorted(prepared.df.collect()) == [
        ("a", "p", 1, 2, True),
        ("b", "p", 3, None, True),
    ]
