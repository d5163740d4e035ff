"""Tests evaluating models on held-out data against simple baselines."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.entities import CUSTOMERS, SALES, to_ddl
from smeltery.inputs import EXTRACT_SCHEMAS, Extract
from smeltery.metrics.revenue import filter_dated_sales
from smeltery.models import (
    buyers,
    demand,
    error_causes,
    identity,
    queries,
    recommendations,
)
from smeltery.models.queries import TRAINING_END_DATE
from tests.compare import assert_same_rows
from tests.samples import frame, collect_sorted_tuples

ML_JOBS = [
    queries.lapse_prediction,
    queries.customer_segments,
    queries.store_revenue_forecast,
    queries.product_recommendations,
    queries.customer_fuzzy_matching,
    queries.error_cause_clusters,
]


@pytest.fixture(scope="module")
def sales(spark, large_extract):
    return (
        filter_dated_sales(Extract(spark, large_extract).silver(SALES))
        .toArrow()
        .to_pandas()
    )


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_churn_auc_is_near_or_above_recency_baseline(spark, large_extract, sales):
    predictions = (
        queries.lapse_prediction(spark, large_extract)
        .toPandas()
        .set_index("customer_id")
    )
    last_order_date = sales[sales.year == 2023].groupby("customer_id").order_date.max()
    assert sorted(predictions.index) == sorted(last_order_date.index)
    assert (
        predictions.lapsed
        != predictions.index.isin(sales[sales.year == 2024].customer_id)
    ).all()
    assert predictions.lapse_probability.between(0, 1).all()
    baseline_auc = compute_auc(-last_order_date.map(date.toordinal), predictions.lapsed)
    assert (
        compute_auc(predictions.lapse_probability, predictions.lapsed)
        > baseline_auc - 0.01
    )


def test_forecast_beats_trailing_twelve_month_average(spark, large_extract, sales):
    forecast = queries.store_revenue_forecast(spark, large_extract).toPandas()
    training_sales = sales[sales.order_date < TRAINING_END_DATE]
    assert len(forecast) == 6 * training_sales.store_id.nunique()
    assert (forecast.forecast_revenue >= 0).all()
    join_keys = ["store_id", "year", "month"]
    actual = forecast.join(
        sales.groupby(join_keys).revenue.sum(), on=join_keys
    ).revenue.fillna(0)
    assert np.allclose(forecast.actual_revenue, actual)
    trailing_revenue = (
        training_sales[training_sales.order_date >= date(2023, 7, 1)]
        .groupby("store_id")
        .revenue.sum()
    )
    baseline = forecast.store_id.map(trailing_revenue).fillna(0) / 12
    assert (forecast.forecast_revenue - actual).abs().sum() < 0.9 * (
        baseline - actual
    ).abs().sum()


def test_predictions_do_not_leak_future_data(spark, sample_extract):
    all_sales_df = Extract(spark, sample_extract).silver(SALES)

    def predict_churn(sales_df):
        return buyers.predict_churn(sales_df).drop("lapsed")

    def forecast_revenue(sales_df):
        return demand.forecast_store_revenue(sales_df, TRAINING_END_DATE).drop(
            "actual_revenue"
        )

    for predict, cutoff_date in (
        (predict_churn, date(2024, 1, 1)),
        (forecast_revenue, TRAINING_END_DATE),
    ):
        assert_same_rows(
            predict(all_sales_df),
            predict(all_sales_df.where(F.col("order_date") < cutoff_date)),
        )


def test_chain_forecast_applies_seasonality_and_growth():
    history = {
        month: (100 + month % 12) * 1.1 ** (month // 12) for month in range(-24, 0)
    }
    assert demand.forecast_chain_revenue(history, 3) == pytest.approx([100, 101, 102])
    assert demand.forecast_chain_revenue({}, 2) == [0, 0]


def test_chain_forecast_uses_all_past_seasons_and_is_robust_to_outliers():
    assert demand.forecast_chain_revenue({-12: 100, -24: 100, -60: 400}, 1)[0] > 110
    assert demand.forecast_chain_revenue({-12: 100, -24_000: 1}, 1) == pytest.approx(
        [100]
    )


def test_segments_have_lower_inertia_than_order_count_quintiles(spark, large_extract):
    customers = queries.customer_segments(spark, large_extract).toPandas()
    customers = customers.sort_values(["order_count", "customer_id"], ignore_index=True)
    log_features = np.log1p(
        customers[["recency_days", "order_count", "total_spend"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.sort_values("total_spend").index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.97
    assert compute_inertia(customers.segment) < compute_inertia(
        customers.index * 5 // len(customers)
    )


def test_recommendations_beat_popularity_baseline(spark, large_extract, sales):
    training_purchases = defaultdict(set)
    holdout_purchases = set()
    for row in sales[sales.quantity > 0].itertuples():
        if row.order_date < TRAINING_END_DATE:
            training_purchases[row.customer_id].add(row.product_id)
        else:
            holdout_purchases.add((row.customer_id, row.product_id))
    buyer_counts = Counter(
        product for products in training_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, candidate)
        for customer, products in training_purchases.items()
        for candidate in [
            product for product in best_sellers if product not in products
        ][:10]
    }

    rows = collect_sorted_tuples(queries.product_recommendations(spark, large_extract))
    recommended_pairs = {(customer, product) for customer, _, product, _ in rows}
    assert len(rows) == len(recommended_pairs) == len(baseline_pairs)
    assert not any(
        product in training_purchases[customer]
        for customer, product in recommended_pairs
    )
    assert all(
        row[1] == 1 or row[3] <= prev_row[3] for prev_row, row in zip(rows, rows[1:])
    )
    assert len(recommended_pairs & holdout_purchases) > len(
        baseline_pairs & holdout_purchases
    )


@pytest.mark.parametrize("products_per_part", [100, 1])
def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, monkeypatch, products_per_part
):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_PART", products_per_part)
    items_by_customer = {"B2": [1, 2, 3, 4, 5], "C2": [1, 2, 3, 4], "C3": [1]}
    rows = [
        (customer, f"P{item}", 1)
        for customer, items in items_by_customer.items()
        for item in items
    ]
    purchases_df = frame(
        spark, "customer_id string, product_id string, quantity int", rows
    )
    actual = collect_sorted_tuples(recommendations.recommend(purchases_df, count=3))
    assert [row[:2] for row in actual] == [("C2", 1), ("C3", 1), ("C3", 2), ("C3", 3)]
    assert actual[0][2] == "P5"
    assert {row[2] for row in actual[1:]} == {"P2", "P3", "P4"}


def test_fuzzy_matching_finds_injected_duplicates_and_ignores_placeholders(spark):
    """Use synthetic customers, with a duplicate account for each of the first 80."""
    rng = Random(1)

    def generate_word():
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        )

    def generate_contacts():
        email = rng.choice(
            [f"{generate_word()}{generate_word()}@mail.example"] * 2
            + ["shop@mail.example"]
        )
        return email, rng.choice([f"555 {rng.randrange(10**7):07}"] * 4 + ["n/a"])

    cities = [generate_word() for _ in range(20)]
    people = [
        (
            f"{generate_word()} {generate_word()}",
            *generate_contacts(),
            rng.choice(cities),
        )
        for _ in range(600)
    ]
    for index, (name, email, phone, city) in enumerate(people[:80]):
        name_variant = rng.choice(
            [name, name.upper(), name.replace("a", "á").replace("e", "i")]
        )
        other_email, other_phone = generate_contacts()
        duplicate_contacts = [
            (email.upper(), other_phone),
            (other_email, phone.replace(" ", "-")),
        ][index % 2]
        people.append((name_variant, *duplicate_contacts, city))
    accounts = [
        (f"C{index:06}", *person, "family", "") for index, person in enumerate(people)
    ]

    clusters = defaultdict(list)
    matches_df = identity.find_probable_duplicates(
        frame(spark, to_ddl(CUSTOMERS.columns), accounts)
    )
    for customer_id, master_id in collect_sorted_tuples(
        matches_df, "customer_id", "master_id"
    ):
        clusters[master_id].append(int(customer_id[1:]))
    matched_pairs = {
        pair for members in clusters.values() for pair in combinations(members, 2)
    }
    true_positives = matched_pairs & {(index, 600 + index) for index in range(80)}
    assert len(true_positives) >= 0.95 * len(matched_pairs)
    assert len(true_positives) >= 0.9 * 80


def test_fuzzy_matching_tolerates_typos_and_ignores_name_collisions(spark):
    """All customer records are synthetic."""
    rng = Random(2)

    def generate_text(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def inject_typo(value):
        position = rng.randrange(5)
        return (
            value[:position]
            + ("0" if value.isdigit() else "x")
            + value[position + rng.randrange(2) :]
        )

    def generate_person():
        contacts = f"{generate_text('prstaei', 9)}@mail.example", generate_text(
            "123456789", 9
        )
        return " ".join(rng.sample(names, 2)), *contacts, rng.choice(cities)

    names = [generate_text("bcdfgaeio", 7) for _ in range(50)]
    cities = [generate_text("klmnaou", 8) for _ in range(30)]
    people = [generate_person() for _ in range(800)]
    assert len({name for name, *_ in people}) < 720
    people += [(*map(inject_typo, fields), city) for *fields, city in people[:40]]
    accounts = [
        (f"C{index:06}", *person, "family", "") for index, person in enumerate(people)
    ]
    matches_df = identity.find_probable_duplicates(
        frame(spark, to_ddl(CUSTOMERS.columns), accounts)
    )
    matched_pairs = collect_sorted_tuples(
        matches_df.where("customer_id != master_id"), "master_id", "customer_id"
    )
    assert matched_pairs == [
        (f"C{index:06}", f"C{800 + index:06}") for index in range(40)
    ]


def test_fuzzy_matching_finds_duplicates_when_earlier_records_share_name_or_phone(
    spark,
):
    """All customer records are synthetic."""
    rng = Random(4)

    def generate_text(alphabet):
        return "".join(rng.choices(alphabet, k=12))

    def generate_person(name=None, phone=None, city=None):
        contacts = f"{generate_text('prstaei')}@mail.example", phone or generate_text(
            "123456789"
        )
        return (
            name or generate_text("bcdfgklm"),
            *contacts,
            city or generate_text("klmnaou"),
        )

    originals = [generate_person() for _ in range(40)]
    people = [generate_person() for _ in range(400)]
    for name, _, phone, city in originals[:3]:
        people += [
            generate_person(name=name, city=city),
            generate_person(phone=phone, city=city),
        ]
    people += originals + [
        generate_person(name, phone, city) for name, _, phone, city in originals
    ]
    accounts = [
        (f"C{index:06}", *person, "family", "") for index, person in enumerate(people)
    ]
    matches_df = identity.find_probable_duplicates(
        frame(spark, to_ddl(CUSTOMERS.columns), accounts)
    )
    links = [
        row[1:]
        for row in collect_sorted_tuples(
            matches_df, "customer_id", "master_id", "matched_on"
        )
    ]
    assert links[-80:-40] == links[-40:]
    assert {matched_on for _, matched_on in links[-80:]} == {"name,city,phone"}


def test_errors_cluster_by_root_cause_regardless_of_wrapper_exception(spark):
    """Use synthetic errors with 50 root causes and a vocabulary of over 5,000 words."""
    rng, rows = Random(3), []

    def generate_words(count):
        return " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(count))

    wrappers = [
        (error_type, generate_words(6))
        for error_type in ("ValueError", "KeyError", "RuntimeError")
    ]
    for cause in range(50):
        root_message = generate_words(100)
        for index, (error_type, message) in enumerate(wrappers * 2):
            root_traceback = f'Traceback (most recent call last):\n  File "a"\nOSError: {root_message} {generate_words(2)}'
            run_fields = (
                f"r{index}",
                "load",
                "dev",
                None,
                datetime(2024, 11, 1, tzinfo=UTC),
                str(cause),
            )
            rows.append(
                (
                    *run_fields,
                    error_type,
                    message,
                    None,
                    None,
                    *rng.sample([root_traceback, None], 2),
                )
            )
    clusters_df = error_causes.cluster_errors(
        frame(spark, EXTRACT_SCHEMAS["error_events"], rows)
    )
    assignments = set(collect_sorted_tuples(clusters_df, "stage", "cause_id"))
    assert sorted(cause_id for _, cause_id in assignments) == list(range(1, 51))


def test_errors_cluster_by_message_template_regardless_of_identifiers(spark):
    rng = Random(1)
    templates = [
        "column {} changed its type since the last load",
        "no answer from host {} after several attempts",
        "permission denied when opening folder {}",
    ]
    rows = []
    for index in range(300):
        cause = rng.choice([0, 0, 0, 0, 1, 1, 2])
        message = templates[cause].format("".join(rng.choices("bcdfghjk", k=8)))
        run_fields = f"r{index}", "load", "dev", None, datetime(2024, 11, 1, tzinfo=UTC)
        rows.append((*run_fields, f"cause {cause + 1}", "RuntimeError", message))
    clusters_df = error_causes.cluster_errors(
        frame(spark, EXTRACT_SCHEMAS["error_events"], rows * 2)
    )
    assignments = collect_sorted_tuples(clusters_df, "stage", "cause_id")
    assert len(assignments) == 300
    assert set(assignments) == {("cause 1", 1), ("cause 2", 2), ("cause 3", 3)}


@pytest.mark.parametrize("job", ML_JOBS, ids=lambda job: job.__name__)
def test_ml_jobs_handle_edge_cases_and_empty_input(
    spark, awkward_extract, empty_extract, job
):
    edge_case_df = job(spark, awkward_extract)
    empty_df = job(spark, empty_extract)
    assert edge_case_df.collect() and not empty_df.collect()
    assert edge_case_df.dtypes == empty_df.dtypes
