import math

from pyspark.sql import functions as F

from ledgerlake.compare import diff
from ledgerlake.operators import approx
from ledgerlake.plans import frames
from ledgerlake.streaming.jobs import active_transactions_stream, line_changes_by_day, upsert_lines


def _land_part(spark, df, path):
    """Write ``df`` as one Parquet file at ``path``."""
    tmp = path + ".tmp"
    df.coalesce(1).write.parquet(tmp)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src_dir.getFileSystem(conf)
    part = [st.getPath() for st in fs.listStatus(src_dir) if st.getPath().getName().endswith(".parquet")][0]
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, jvm.org.apache.hadoop.fs.Path(path), False, conf)


def test_line_upsert_batches_in_any_order(spark, data_dir, tmp_dir):
    src = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{src}/erp_transactionline.parquet")
    mod = F.col("transaction_line_last_modified_date")
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    newer, older = lines.where(mod > cut), lines.where(mod <= cut)
    feed = f"{tmp_dir}/feed"
    # Newer versions land first; older ones arrive after a stop and restart.
    _land_part(spark, newer, f"{feed}/erp_transactionline-1.parquet")
    upsert_lines(spark, feed, f"{tmp_dir}/table", f"{tmp_dir}/ckpt")
    _land_part(spark, older.where(F.col("transaction_line_nsid") % 2 == 0), f"{feed}/erp_transactionline-2.parquet")
    _land_part(spark, older.where(F.col("transaction_line_nsid") % 2 == 1), f"{feed}/erp_transactionline-3.parquet")
    store = upsert_lines(spark, feed, f"{tmp_dir}/table", f"{tmp_dir}/ckpt")
    assert diff(store.read().collect(), frames.current_lines(spark, src).collect()) is None


def test_line_upsert_survives_restart(spark, data_dir, tmp_dir):
    src = f"{data_dir}/sf0.001"
    store = upsert_lines(spark, src, f"{tmp_dir}/table", f"{tmp_dir}/ckpt")
    # A restart over the same checkpoint finds nothing new and changes nothing.
    again = upsert_lines(spark, src, f"{tmp_dir}/table", f"{tmp_dir}/ckpt")
    expected = frames.current_lines(spark, src).collect()
    assert diff(store.read().collect(), expected) is None
    assert diff(again.read().collect(), expected) is None


def test_change_counts_and_deletions_stream(spark, data_dir, tmp_dir):
    src = f"{data_dir}/sf0.001"
    counts = line_changes_by_day(spark, src, f"{tmp_dir}/days")
    assert counts.agg(F.sum("changes")).first()[0] == spark.read.parquet(f"{src}/erp_transactionline.parquet").count()
    active = active_transactions_stream(spark, src, f"{tmp_dir}/active")
    assert diff(active.collect(), frames.active_transactions(spark, src).collect()) is None


def test_quantiles_within_rank_error(spark, data_dir):
    lines = frames.current_lines(spark, f"{data_dir}/sf0.01")
    q = {r.currency: r for r in approx.amount_quantiles(lines).collect()}
    vals = {}
    for r in lines.where(F.col("foreign_amount").isNotNull() & F.col("foreign_currency").isNotNull()).select(
        "foreign_currency", F.col("foreign_amount").cast("double")
    ).collect():
        vals.setdefault(r[0], []).append(r[1])
    for cur, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert q[cur].n == n
        for p, v in ((0.5, q[cur].p50), (0.9, q[cur].p90), (0.99, q[cur].p99)):
            assert v in xs
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_distinct_close_to_exact(spark, data_dir):
    hdr = frames.active_transactions(spark, f"{data_dir}/sf0.01")
    got = {(r.bu_nsid, r.month): r.approx_customers for r in approx.monthly_active_customers(hdr).collect()}
    exact = {
        (r.bu_nsid, r.month): r.n
        for r in hdr.where(F.col("customer_nsid").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("bu_nsid", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.count_distinct("customer_nsid").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_stratified_sample(spark, data_dir):
    lines = frames.current_lines(spark, f"{data_dir}/sf0.01")
    sample = approx.stratified_sample(lines, "foreign_currency", 0.01, seed=3)
    s1 = sample.collect()
    assert diff(s1, approx.stratified_sample(lines, "foreign_currency", 0.01, seed=3).collect()) is None
    keys = [(r.transaction_nsid, r.transaction_line_nsid) for r in s1]
    assert len(keys) == len(set(keys))
    strata = {r[0] for r in lines.select("foreign_currency").distinct().collect()}
    assert {r.foreign_currency for r in s1} == strata
    sizes = {r[0]: r[1] for r in lines.groupBy("foreign_currency").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("foreign_currency").count().collect()}
    for s, n in sizes.items():
        if n >= 1000:
            assert abs(got[s] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_lower_median_exact_with_hot_group_and_ties(spark):
    import random

    rnd = random.Random(7)
    rows = [(1, float(rnd.randint(0, 50))) for _ in range(20000)]  # hot group, many ties
    rows += [(2, rnd.random()) for _ in range(7)] + [(3, 5.0)] * 4 + [(4, 1.0), (4, 2.0)]
    df = spark.createDataFrame(rows, "g bigint, v double")
    got = {r.g: r.median for r in approx.lower_medians(df, ["g"], "v", accuracy=1000).collect()}
    by = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    expected = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in by.items()}
    assert got == expected


def test_deletion_stream_any_interleaving(spark, data_dir, tmp_dir):
    src = f"{data_dir}/sf0.001"
    headers = spark.read.parquet(f"{src}/erp_transaction.parquet")
    deletions = spark.read.parquet(f"{src}/erp_deleted_records.parquet")
    feed = f"{tmp_dir}/feed"
    # Deletions land before the header changes they remove, then the rest after a restart.
    _land_part(spark, deletions.where(F.col("transaction_nsid") % 2 == 0), f"{feed}/erp_deleted_records-1.parquet")
    _land_part(spark, headers.where(F.col("transaction_nsid") % 3 == 0), f"{feed}/erp_transaction-1.parquet")
    first = active_transactions_stream(spark, feed, f"{tmp_dir}/state")
    assert first.count() >= 0
    _land_part(spark, headers.where(F.col("transaction_nsid") % 3 != 0), f"{feed}/erp_transaction-2.parquet")
    _land_part(spark, deletions.where(F.col("transaction_nsid") % 2 != 0), f"{feed}/erp_deleted_records-2.parquet")
    final = active_transactions_stream(spark, feed, f"{tmp_dir}/state")
    assert diff(final.collect(), frames.active_transactions(spark, src).collect()) is None


def test_change_counts_stream_survives_restart(spark, data_dir, tmp_dir):
    src = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{src}/erp_transactionline.parquet")
    feed = f"{tmp_dir}/feed"
    _land_part(spark, lines.where(F.col("transaction_line_nsid") % 2 == 0), f"{feed}/erp_transactionline-1.parquet")
    line_changes_by_day(spark, feed, f"{tmp_dir}/days")
    _land_part(spark, lines.where(F.col("transaction_line_nsid") % 2 != 0), f"{feed}/erp_transactionline-2.parquet")
    got = line_changes_by_day(spark, feed, f"{tmp_dir}/days")
    expected = line_changes_by_day(spark, src, f"{tmp_dir}/days_whole")
    assert diff(got.collect(), expected.collect()) is None


def test_merge_is_idempotent_and_order_free(spark, data_dir, tmp_dir):
    import datetime as dt

    from ledgerlake.plans.current_store import CurrentStore
    from ledgerlake.specs import TRANSACTIONLINE

    src = f"{data_dir}/sf0.001"
    stg = frames.staged(spark, src, TRANSACTIONLINE)
    mod = F.col("transaction_line_last_modified_date")
    cutoff = F.lit(dt.datetime(2025, 1, 1))
    base, inc = stg.where(mod < cutoff), stg.where(mod >= cutoff)
    half_a, half_b = inc.where(F.col("transaction_line_nsid") % 2 == 0), inc.where(F.col("transaction_line_nsid") % 2 == 1)
    expected = frames.current_lines(spark, src).collect()
    for n, parts in enumerate([[base, inc, inc], [base, half_b, half_a], [half_a, base, half_b]]):
        store = CurrentStore(spark, f"{tmp_dir}/store{n}", TRANSACTIONLINE, bucket_width=300)
        for p in parts:
            store.merge(p)
        assert diff(store.read().collect(), expected) is None
