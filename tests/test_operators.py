"""Operators checked against brute-force versions on small hand-built rows."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import activity, claims, customers, ordering, quality
from tidemark.operators.changes import merge_snapshot, snapshot_diff

BASE = datetime(2024, 1, 1)


def test_prior_max_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, BASE + timedelta(minutes=rng.randint(0, 500)) if rng.random() > 0.1 else None)
            for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz")
    got = {r["id"]: r["prior_max"] for r in
           ordering.prior_max(df, "id", "created_at", buckets=7).collect()}
    for i, _ in rows:
        earlier = [t for j, t in rows if j < i and t is not None]
        assert got[i] == (max(earlier) if earlier else None)


def _sessions_brute(rows, gap):
    by_admin = {}
    for _id, admin, action, t in rows:
        if admin is not None and t is not None:
            by_admin.setdefault(admin, []).append((t, action))
    out = set()
    for admin, items in by_admin.items():
        items.sort()
        start, last, actions, n = items[0][0], items[0][0], {items[0][1]}, 1
        for t, a in items[1:]:
            if (t - last).total_seconds() > gap * 60:
                out.add((admin, start, last, n, len(actions)))
                start, actions, n = t, set(), 0
            last, n = t, n + 1
            actions.add(a)
        out.add((admin, start, last, n, len(actions)))
    return out


def test_sessions_match_brute_force_across_chunk_boundaries(spark):
    rng = random.Random(11)
    rows, t = [], BASE
    for i in range(600):
        # One hot admin (most rows) plus a few others; gaps straddle the 30-minute rule.
        admin = 1 if rng.random() < 0.7 else rng.choice([2, 3, None])
        t = t + timedelta(minutes=rng.choice([0, 1, 10, 29, 30, 31, 45, 90]))
        rows.append((i, admin, rng.choice(["view", "edit"]), t))
    rows.append((999, 2, "view", None))
    df = spark.createDataFrame(rows, "id bigint, admin_id bigint, action string, created_at timestamp_ntz")
    got = {tuple(r) for r in activity.sessions(df, 30, "1 hour").collect()}
    assert got == _sessions_brute(rows, 30)


def _runs(spark, times):
    return spark.createDataFrame([(t,) for t in times], "run_ts timestamp_ntz")


def test_identity_clusters_follow_chains(spark):
    # Made-up contact details for the test.
    rows = [(1, " A@x.org", "+999 712 345 678"), (2, "b@x.org", "0712345678"),
            (3, "b@x.org", None), (4, "c@x.org", "123"), (5, None, None), (6, "a@X.ORG ", None)]
    df = spark.createDataFrame(rows, "id bigint, email string, phone string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in customers.identity_clusters(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 6: (1, 4), 4: (4, 1), 5: (5, 1)}


def test_hierarchy_cycle_is_an_error(spark):
    orgs = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "id bigint, parent_id bigint")
    with pytest.raises(ValueError):
        claims.organization_closure(orgs).collect()


def test_hierarchy_rollup_with_dangling_parent(spark):
    orgs = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99)], "id bigint, parent_id bigint")
    cl = spark.createDataFrame([(3, Decimal("1.50")), (3, Decimal("2.00")), (1, Decimal("1.00")),
                                (7, Decimal("9.00"))], "organization_id bigint, amount_claimed decimal(12,2)")
    got = {r["organization_id"]: (r["depth"], r["root_id"], r["own_claims"], r["total_claims"],
                                  r["total_claimed"])
           for r in claims.hierarchy_rollup(orgs, cl).collect()}
    assert got == {1: (0, 1, 1, 3, Decimal("4.50")), 2: (1, 1, 0, 2, Decimal("3.50")),
                   3: (2, 1, 2, 2, Decimal("3.50")), 4: (0, 4, 0, 0, Decimal("0.00"))}


def test_snapshot_diff_and_merge(spark):
    schema = "id bigint, a string, b bigint"
    before = spark.createDataFrame([(1, "x", 1), (2, "y", None), (3, "z", 3), (4, None, 4)], schema)
    after = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (4, None, 4), (5, "n", 5)], schema)
    diff = {r["id"]: (r["change"], r["changed_columns"]) for r in
            snapshot_diff(before, after).collect()}
    assert diff == {2: ("update", ["b"]), 3: ("delete", []), 5: ("insert", [])}
    merged = merge_snapshot(before, after)
    again = merge_snapshot(merged, after)
    assert sorted(merged.collect()) == sorted(again.collect())
    assert sorted(r["id"] for r in merged.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r["id"] for r in merge_snapshot(before, after, delete_missing=True).collect()) \
        == [1, 2, 4, 5]


def test_reconcile_is_a_multiset_difference(spark):
    schema = "id bigint, v string"
    src = spark.createDataFrame([(1, None), (1, None), (2, "x")], schema)
    tgt = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, "y")], schema)
    row = quality.reconcile("t", src, tgt).first()
    assert (row["source_rows"], row["target_rows"], row["missing"], row["surplus"],
            row["matches"]) == (3, 4, 1, 2, False)


@pytest.mark.parametrize("value,email,phone", [
    ("write to a.b@example.co.ke today", True, False),
    ("no-at-sign.example.com", False, False),
    ("+999 712 345 678", False, True),
    ("0712345678", False, True),
    ("id 12345678", False, False),
    ("12345678901234", False, False),
    ("ref A123456789", False, False),
    ("call 0712345678, thanks", False, False),
    ("call: 0712345678, thanks", False, True),
])
def test_pii_patterns(spark, value, email, phone):
    # Made-up contact details for the test.
    df = spark.createDataFrame([(value,)], "v string")
    row = quality.pii_scan("t", df).first()
    assert (row["emails"] == 1, row["phones"] == 1) == (email, phone)


def test_sample_is_repeatable_and_close_to_the_fraction(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(20000)]
    df = spark.createDataFrame(rows, "id bigint, action string")
    first = activity.stratified_sample(df, 0.1, 7)
    assert sorted(first.collect()) == sorted(activity.stratified_sample(df, 0.1, 7).collect())
    assert sorted(first.collect()) != sorted(activity.stratified_sample(df, 0.1, 8).collect())
    for action, n in (("a", 13333), ("b", 6667)):
        kept = first.where(F.col("action") == action).count()
        assert abs(kept - n * 0.1) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1


def test_approximations_stay_within_their_bounds(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "sf0.01")
    log = spark.read.parquet(f"{folder}/tbl_activity_log.parquet")
    approx = {r["day"]: r for r in activity.approx_distinct_daily(log).collect()}
    exact = (log.where("created_at is not null").groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("admin_id").alias("admins"),
                  F.count_distinct("entity_type", "entity_id").alias("entities")).collect())
    for field in ("admins", "entities"):
        errors = [abs(approx[row["day"]][field] - row[field]) / row[field] for row in exact
                  if row[field]]
        assert max(errors) <= 0.10
        assert sum(e > 0.05 for e in errors) <= 0.01 * len(errors)
    claims_df = spark.read.parquet(f"{folder}/tbl_claim.parquet")
    estimates = claims.amount_quantiles(claims_df).collect()
    for row in estimates:
        values = sorted(float(r[0]) for r in claims_df.where(
            F.col("accidenttype_id").eqNullSafe(F.lit(row["accidenttype_id"])))
            .select("amount_claimed").collect())
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            low = values[max(0, int(-(-(q - 0.01) * len(values) // 1)) - 1)]
            high = values[min(len(values) - 1, int(-(-(q + 0.01) * len(values) // 1)) - 1)]
            assert low <= row[name] <= high


def test_failure_model_holds_up_on_held_out_payments(spark, data_dir):
    import os

    from tidemark.operators.models import train_failure_model, volume_anomalies

    folder = os.path.join(data_dir, "sf0.01")
    payments = spark.read.parquet(f"{folder}/tbl_payments.parquet")
    log = spark.read.parquet(f"{folder}/tbl_payment_log.parquet")
    _, scored, auc = train_failure_model(payments, log)
    assert scored.count() == payments.join(log, payments["id"] == log["payment_id"], "left_semi").count()
    rows = scored.where("held_out AND label IS NOT NULL").select("label", "prediction", "p_failed").collect()
    assert 0.15 < len(rows) / scored.count() < 0.25
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    base_rate = sum(r["label"] for r in rows) / len(rows)
    # These payments carry little signal; the model must at least match the majority class.
    assert accuracy >= max(base_rate, 1 - base_rate) - 0.01
    assert 0.0 <= auc <= 1.0 and all(0.0 <= r["p_failed"] <= 1.0 for r in rows)
    volumes = volume_anomalies({"tbl_payment_log": log}).collect()
    days = {r["day"] for r in volumes}
    assert len(days) == len(volumes)
    assert sum(r["anomaly"] is not None for r in volumes) <= 0.05 * len(volumes)


def test_status_history_spans_day_chunks_like_a_plain_window(spark):
    rng = random.Random(5)
    rows, t = [], BASE
    for i in range(300):
        t = t + timedelta(hours=rng.choice([0, 1, 7, 30]))
        rows.append((i, 1 if rng.random() < 0.6 else rng.randint(2, 5), None, rng.randint(1, 8),
                     None, None, t))
    df = spark.createDataFrame(rows, "id bigint, claim_id bigint, from_status_id bigint, "
                                     "to_status_id bigint, changed_by bigint, reason string, "
                                     "created_at timestamp_ntz")
    got = {(r["claim_id"], r["version"]): (r["status_id"], r["valid_from"], r["valid_to"])
           for r in claims.status_history(df).collect()}
    expected = {}
    for claim in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == claim), key=lambda r: (r[6], r[0]))
        for k, r in enumerate(mine):
            expected[(claim, k + 1)] = (r[3], r[6], mine[k + 1][6] if k + 1 < len(mine) else None)
    assert got == expected


def test_fingerprint_ignores_order_and_sees_changes(spark):
    schema = "id bigint, a string, b string"
    rows = [(i, None if i % 3 else "x", None if i % 2 else "y") for i in range(50)]
    df = spark.createDataFrame(rows, schema)
    same = spark.createDataFrame(list(reversed(rows)), schema).repartition(7)
    swapped = spark.createDataFrame([(0, None, "x")] + rows[1:], schema)
    fingerprint = quality.table_fingerprint
    value = fingerprint("t", df).first()["fingerprint"]
    assert value == fingerprint("t", same).first()["fingerprint"]
    assert value != fingerprint("t", swapped).first()["fingerprint"]


def test_synced_target_has_the_source_fingerprint(spark, data_dir):
    import os

    from tidemark.jobs import sync

    folder = os.path.join(data_dir, "odd")
    target = sync.full_refresh_table(spark, folder)
    source = spark.read.parquet(f"{folder}/tbl_claim.parquet")
    assert quality.table_fingerprint("t", target).first() == \
        quality.table_fingerprint("t", source).first()


def test_a_value_swapped_between_rows_counts_as_two_changes(spark):
    schema = "id bigint, amount decimal(12,2), note string"
    source = spark.createDataFrame([(1, Decimal("1.10"), "a"), (2, Decimal("2.20"), None), (2, Decimal("2.20"), None),
                                    (3, Decimal("3.30"), "c")], schema)
    swapped = spark.createDataFrame([(1, Decimal("3.30"), "a"), (2, Decimal("2.20"), None), (2, Decimal("2.20"), None),
                                     (3, Decimal("1.10"), "c")], schema)

    def changed(landed):
        return {r["column_name"]: r["changed"] for r in quality.type_fidelity("t", source, landed).collect()}

    assert changed(source) == {"id": 0, "amount": 0, "note": 0}
    assert changed(swapped) == {"id": 0, "amount": 2, "note": 0}
    assert changed(source.filter("id < 3")) == {"id": 1, "amount": 1, "note": 1}
