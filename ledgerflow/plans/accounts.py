"""Reports that follow money and balances from account to account.

They read a ledger: transactions with an id (``txn_id``), where rows with the
same id are copies of one transaction.  One account may take part in a large
share of all transactions, so no step gathers an account's whole history in one
task; work is split by account and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.graph import connected_components
from ledgerflow.plans.reports import ROUND2
from ledgerflow.sources.tables import read_table, stage
from ledgerflow.sources.versions import VersionedTable
from ledgerflow.storage import new_work_dir

RINGS = T.StructType([T.StructField("account", T.StringType()), T.StructField("ring", T.StringType()), T.StructField("ring_accounts", T.LongType())])
#: Hours within which transferred money must be cashed out to count as a chain.
CASH_OUT_HOURS = 24
#: Hours within which money must be back to count as a round trip.
ROUND_TRIP_HOURS = 168
#: About how many links between accounts one task works on, and how many of them may belong to one account.
LINKS_PER_TASK = 1_000_000
LINKS_PER_SLICE = 100_000


def account_entries(ledger: DataFrame) -> DataFrame:
    """Two entries a transaction, one for each account, with its balances before and after."""
    columns = ["txn_id", "step", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest"]
    sender = F.struct(
        F.col("nameOrig").alias("account"), F.lit("sender").alias("role"), F.col("oldbalanceOrg").alias("old_balance"), F.col("newbalanceOrig").alias("new_balance")
    )
    recipient = F.struct(
        F.col("nameDest").alias("account"), F.lit("recipient").alias("role"), F.col("oldbalanceDest").alias("old_balance"), F.col("newbalanceDest").alias("new_balance")
    )
    once = ledger.select(*columns).dropDuplicates(["txn_id"])
    return once.select("txn_id", "step", F.inline(F.array(sender, recipient))).filter("account is not null")


def find_balance_gaps(ledger: DataFrame) -> DataFrame:
    """Entries whose old balance differs from the new balance that the account's entry before left.

    Entries of one step are compared within the step.  The first one of a step is
    compared with the last one of the account's step before, for which one row an
    account and step is enough.
    """
    in_step = Window.partitionBy("account", "step").orderBy("txn_id", F.col("role").desc())
    whole_step = in_step.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = Window.partitionBy("account").orderBy("step")
    placed = account_entries(ledger).select(
        "*",
        F.row_number().over(in_step).alias("place"),
        F.lag("new_balance").over(in_step).alias("expected_balance"),
        F.last("new_balance").over(whole_step).alias("step_balance"),
    )
    columns = ["account", "txn_id", "role", "step", "expected_balance", "old_balance"]
    later = placed.filter("place > 1").select(*columns)
    first = placed.filter("place = 1").withColumn("expected_balance", F.lag("step_balance").over(steps)).select(*columns)
    gap = F.round(F.col("old_balance") - F.col("expected_balance"), 2)
    return later.union(first).withColumn("gap", gap).filter("gap <> 0")


def balance_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance gaps of every account in the ledger, the busiest merchant included."""
    return find_balance_gaps(read_table(spark, data_dir, "money_ledger"))


BALANCE_CHAIN_GAPS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (txn_id) * FROM money_ledger),
entries AS (
  SELECT nameOrig AS account, txn_id, 'sender' AS role, step, oldbalanceOrg AS old_balance, newbalanceOrig AS new_balance FROM once
  UNION ALL SELECT nameDest, txn_id, 'recipient', step, oldbalanceDest, newbalanceDest FROM once),
chained AS (
  SELECT *, lag(new_balance) OVER (PARTITION BY account ORDER BY step, txn_id, role DESC) AS expected_balance
  FROM entries WHERE account IS NOT NULL),
gaps AS (SELECT *, {ROUND2('(old_balance - expected_balance)')} AS gap FROM chained)
SELECT account, txn_id, role, step, expected_balance, old_balance, gap FROM gaps WHERE gap <> 0
"""


def find_cash_outs(ledger: DataFrame, hours: int = CASH_OUT_HOURS) -> DataFrame:
    """For each transfer, the first later cash-out of the same amount by its recipient within ``hours`` steps.

    Time is cut into blocks of ``hours`` steps.  A cash-out stands in its own block
    and in the one before, so a transfer finds all that it can match in its own
    block, and no task sees more than two blocks of one account.
    """
    moves = ledger.select("txn_id", "step", "type", "amount", "nameOrig", "nameDest").filter(
        F.col("type").isin("TRANSFER", "CASH_OUT") & (F.col("amount") > 0) & ~F.isnan("amount")
    )
    cash_out = F.col("type") == "CASH_OUT"
    block = F.floor(F.col("step") / hours)
    placed = moves.dropDuplicates(["txn_id"]).select(
        "txn_id",
        "step",
        "amount",
        F.when(cash_out, F.col("nameOrig")).otherwise(F.col("nameDest")).alias("account"),
        F.when(cash_out, F.struct("step", "txn_id")).alias("cash_out"),
        F.explode(F.when(cash_out, F.array(block - 1, block)).otherwise(F.array(block))).alias("block"),
    )
    # From the latest to the earliest, the last cash-out seen is the next one in time.
    backwards = Window.partitionBy("account", "amount", "block").orderBy(F.desc("step"), F.desc("txn_id"))
    following = F.last("cash_out", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = placed.filter("account is not null").withColumn("following", following).filter("cash_out is null")
    waited = F.col("following.step") - F.col("step")
    return matched.filter(waited <= hours).select(
        F.col("txn_id").alias("transfer_id"), F.col("following.txn_id").alias("cash_out_id"), "account", "amount", waited.cast("int").alias("hours")
    )


def transfer_cash_out_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers in the ledger that were cashed out within a day."""
    return find_cash_outs(read_table(spark, data_dir, "money_ledger"))


TRANSFER_CASH_OUT_CHAINS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (txn_id) * FROM money_ledger WHERE amount > 0 AND NOT isnan(amount))
SELECT t.txn_id AS transfer_id, arg_min(c.txn_id, (c.step, c.txn_id)) AS cash_out_id, any_value(t.nameDest) AS account,
  any_value(t.amount) AS amount, CAST(min(c.step) - any_value(t.step) AS INTEGER) AS hours
FROM once t JOIN once c ON c.nameOrig = t.nameDest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND (c.step, c.txn_id) > (t.step, t.txn_id) AND c.step <= t.step + {CASH_OUT_HOURS}
GROUP BY t.txn_id
"""


def find_fraud_rings(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """Accounts that fraudulent transactions connect, each with the smallest account name and the size of its ring."""
    links = ledger.filter("isFraud = 1").select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"))
    members = connected_components(spark, links)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("ring_accounts"))
    return members.join(sizes, "component").select(F.col("node").alias("account"), F.col("component").alias("ring"), "ring_accounts")


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts in the ledger."""
    return find_fraud_rings(spark, read_table(spark, data_dir, "money_ledger"))


FRAUD_RINGS_SQL = """
WITH RECURSIVE links AS (
  SELECT nameOrig AS a, nameDest AS b FROM money_ledger WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
  UNION SELECT nameDest, nameOrig FROM money_ledger WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
reached(account, other) AS (SELECT a, a FROM links UNION SELECT r.account, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT account, min(other) AS ring, count(*) AS ring_accounts FROM reached GROUP BY account
"""


def join_new_frauds(spark: SparkSession, rings: DataFrame, postings: DataFrame) -> DataFrame:
    """The stored ``rings`` after the frauds in ``postings``, with each account's ``old_ring``, NULL if it was in none.

    Each account of a new link stands for its stored ring, so only the links between
    rings and new accounts are followed, however large the rings are.  A ring that is
    joined takes the smallest name.  Postings that were taken in before change nothing.
    """
    links = postings.filter("isFraud = 1 and nameOrig is not null and nameDest is not null").select("nameOrig", "nameDest").distinct()
    links = stage(spark, links, new_work_dir(spark, "new-links"))
    known = rings.select("account", F.col("ring").alias("old_ring"))

    def by_ring(frame: DataFrame, name: str) -> DataFrame:
        found = frame.join(known, frame[name] == known["account"], "left")
        return found.withColumn(name, F.coalesce("old_ring", name)).drop("account", "old_ring")

    joined = connected_components(spark, by_ring(by_ring(links, "nameOrig"), "nameDest").toDF("a", "b"))
    named = links.select(F.explode(F.array("nameOrig", "nameDest")).alias("account")).distinct()
    members = known.join(named, "account", "full").withColumn("before", F.coalesce("old_ring", "account"))
    members = members.join(joined, members["before"] == joined["node"], "left").select("account", F.coalesce("component", "before").alias("ring"), "old_ring")
    sizes = members.groupBy("ring").agg(F.count("*").alias("ring_accounts"))
    return members.join(sizes, "ring").select("account", "ring", "ring_accounts", "old_ring")


def rings_table(path: str) -> VersionedTable:
    return VersionedTable(path, RINGS)


def refresh_fraud_rings(spark: SparkSession, rings: VersionedTable, postings: DataFrame) -> DataFrame:
    """Take new ``postings`` into the stored ``rings``; returns the rings with each account's ring before."""
    refreshed = stage(spark, join_new_frauds(spark, rings.read(spark), postings), new_work_dir(spark, "rings"))
    rings.replace(refreshed)
    return refreshed


def find_fraud_proximity(spark: SparkSession, ledger: DataFrame, rounds: int = 21) -> DataFrame:
    """(account, in_fraud, score): how closely transactions connect each account to known fraud.

    A score is half of whether a fraud names the account, plus half of the mean score of
    the other parties to its transactions: the chance that a walk over transactions,
    which ends at each account by the toss of a coin, ends at one named in a fraud.  Each
    round halves what a score can still be off by.  Transactions of the same two accounts
    are one weighted link.  Rows with a NULL account are left out.

    The links are dealt out once, by the account whose score they hand on, and stay where
    they are in all rounds.  Scores are dealt out to them by the same key and never sent
    whole to every task, so the driver sees none of them however many accounts there are.
    """
    once = ledger.select("txn_id", "nameOrig", "nameDest", "isFraud").filter("nameOrig is not null and nameDest is not null").dropDuplicates(["txn_id"])
    fraud = F.coalesce(F.col("isFraud") == 1, F.lit(False))
    pairs = once.groupBy("nameOrig", "nameDest").agg(F.count("*").alias("n"), F.max(fraud).alias("fraud"))
    there, back = F.struct(F.col("nameOrig").alias("account"), F.col("nameDest").alias("other")), F.struct(F.col("nameDest").alias("account"), F.col("nameOrig").alias("other"))
    ends = F.when(F.col("nameOrig") == F.col("nameDest"), F.array(there)).otherwise(F.array(there, back))
    links = pairs.select("n", "fraud", F.inline(ends)).groupBy("account", "other").agg(F.sum("n").alias("n"), F.max("fraud").alias("fraud"))
    links = stage(spark, links, new_work_dir(spark, "account-links"))
    slices = F.ceil(F.count("*") / LINKS_PER_SLICE)
    accounts = links.groupBy("account").agg(F.max("fraud").alias("in_fraud"), F.sum("n").alias("all"), slices.alias("slices"))
    own = F.col("in_fraud").cast("double")
    scores = stage(spark, accounts.withColumn("score", own), new_work_dir(spark, "scores"))
    sliced = links.join(scores.select(F.col("account").alias("other"), "slices").hint("merge"), "other")
    sliced = sliced.select("account", "other", "n", F.pmod(F.xxhash64("account"), "slices").alias("slice"))
    tasks = max(spark.sparkContext.defaultParallelism, 1 + links.count() // LINKS_PER_TASK)
    dealt = sliced.repartition(tasks, "other", "slice").persist()
    for _ in range(rounds):
        sent = scores.select(F.col("account").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "score")
        near = dealt.join(sent.hint("shuffle_hash"), ["other", "slice"]).groupBy("account").agg(F.sum(F.col("n") * F.col("score")).alias("near"))
        nearer = scores.join(near.hint("merge"), "account").withColumn("score", own / 2 + F.col("near") / F.col("all") / 2).drop("near")
        scores = stage(spark, nearer, new_work_dir(spark, "scores"))
    dealt.unpersist()
    return scores.select("account", "in_fraud", "score")


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness of every account in the ledger to known fraud."""
    return find_fraud_proximity(spark, read_table(spark, data_dir, "money_ledger"))


def close_days(ledger: DataFrame) -> DataFrame:
    """(account, transaction_day, closing_balance, entries): every account's balance at the end of each day.

    Days run from the account's first entry with a known new balance to the ledger's last
    day.  A day's entries become one row first, so the busiest account has a row a day.
    An entry with a NULL balance counts, but leaves the balance as it was.
    """
    order = F.struct("step", "txn_id", F.when(F.col("role") == "sender", 0).otherwise(1))
    known = F.when(F.col("new_balance").isNotNull(), F.struct(order.alias("at"), F.col("new_balance").alias("balance")))
    entries = account_entries(ledger).filter("step is not null")
    days = entries.groupBy("account", F.floor(F.col("step") / 24).alias("day")).agg(F.max(known)["balance"].alias("balance"), F.count("*").alias("entries"))
    last_day = ledger.agg(F.floor(F.max("step") / 24).alias("last_day"))
    so_far = Window.partitionBy("account").orderBy("day")
    carried = days.withColumns({"balance": F.last("balance", ignorenulls=True).over(so_far), "next": F.lead("day").over(so_far)})
    until = F.coalesce(F.col("next") - 1, F.col("last_day"))
    filled = carried.filter("balance is not null").crossJoin(F.broadcast(last_day))  # one row
    each = filled.select("account", "day", "balance", "entries", F.explode(F.sequence("day", until)).alias("transaction_day"))
    own = F.when(F.col("transaction_day") == F.col("day"), F.col("entries")).otherwise(0)
    return each.select("account", "transaction_day", F.col("balance").alias("closing_balance"), own.cast("long").alias("entries"))


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balances of every account in the ledger."""
    return close_days(read_table(spark, data_dir, "money_ledger"))


DAILY_CLOSING_BALANCES_SQL = """
WITH once AS (SELECT DISTINCT ON (txn_id) * FROM money_ledger),
entries AS (
  SELECT nameOrig AS account, step, txn_id, 0 AS place, newbalanceOrig AS balance FROM once WHERE nameOrig IS NOT NULL
  UNION ALL SELECT nameDest, step, txn_id, 1, newbalanceDest FROM once WHERE nameDest IS NOT NULL),
days AS (SELECT account, step // 24 AS day, arg_max(balance, (step, txn_id, place)) FILTER (balance IS NOT NULL) AS balance, count(*) AS entries FROM entries GROUP BY 1, 2),
firsts AS (SELECT account, min(day) AS first_day FROM days WHERE balance IS NOT NULL GROUP BY 1),
grid AS (SELECT account, unnest(range(first_day, (SELECT max(step) // 24 + 1 FROM money_ledger))) AS day FROM firsts)
SELECT account, CAST(day AS BIGINT) AS transaction_day, last_value(balance IGNORE NULLS) OVER (PARTITION BY account ORDER BY day) AS closing_balance,
  coalesce(entries, 0) AS entries
FROM grid LEFT JOIN days USING (account, day)
"""


def _follows(later: str, earlier: str) -> Column:
    return F.struct(f"{later}.step", f"{later}.txn_id") > F.struct(f"{earlier}.step", f"{earlier}.txn_id")


def find_round_trips(spark: SparkSession, ledger: DataFrame, hours: int = ROUND_TRIP_HOURS) -> DataFrame:
    """(txn_ids, account, amount, hours) of money that comes back to its account through one to three others.

    Each transaction starts where the one before ended, and comes later.  Only accounts
    that both send and receive can lie on the way, which leaves out the busiest
    merchants.  Pairs of transactions in a row are found first, account by account and
    week by week; a longer trip is a pair that meets a transaction or another pair
    going back, by both of its ends.
    """
    moved = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("amount") > 0)
    back = F.coalesce(F.col("type") == "CASH_IN", F.lit(False))
    moves = ledger.filter(moved & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull() & F.col("step").isNotNull()).dropDuplicates(["txn_id"])
    source, target = F.when(back, F.col("nameDest")).otherwise(F.col("nameOrig")), F.when(back, F.col("nameOrig")).otherwise(F.col("nameDest"))
    moves = moves.select(source.alias("source"), target.alias("target"), F.struct("step", "txn_id", "amount").alias("move")).filter("source <> target")
    moves = stage(spark, moves, new_work_dir(spark, "moves"))
    moves = moves.join(moves.select(F.col("target").alias("source")).distinct(), "source", "left_semi")
    moves = moves.join(moves.select(F.col("source").alias("target")).distinct(), "target", "left_semi")
    block = lambda move: F.floor(F.col(f"{move}.step") / (hours + 1))
    # A transaction within the time after one is in its block or in the next.
    first = moves.select("source", F.col("target").alias("via"), F.col("move").alias("one")).withColumn("block", F.explode(F.array(block("one"), block("one") + 1)))
    second = moves.select(F.col("source").alias("via"), "target", F.col("move").alias("two")).withColumn("block", block("two"))
    in_time = lambda last, start: F.col(f"{last}.step") - F.col(f"{start}.step") <= hours
    pairs = first.join(second, ["via", "block"]).filter(_follows("two", "one") & in_time("two", "one")).drop("block")
    pairs = stage(spark, pairs, new_work_dir(spark, "pairs"))
    there = pairs.filter("source <> target")
    one_back = moves.select(F.col("source").alias("target"), F.col("target").alias("source"), F.col("move").alias("three"))
    two_back = there.select(F.col("source").alias("target"), F.col("target").alias("source"), F.col("via").alias("via2"), F.col("one").alias("three"), F.col("two").alias("four"))
    through_two = there.join(one_back, ["source", "target"]).filter(_follows("three", "two") & in_time("three", "one"))
    through_three = there.join(two_back, ["source", "target"]).filter(_follows("three", "two") & in_time("four", "one") & (F.col("via") != F.col("via2")))

    def trips(found: DataFrame, *moves: str) -> DataFrame:
        amounts = F.array_min(F.array(*[f"{m}.amount" for m in moves]))
        waited = F.col(f"{moves[-1]}.step") - F.col(f"{moves[0]}.step")
        return found.select(F.array(*[f"{m}.txn_id" for m in moves]).alias("txn_ids"), F.col("source").alias("account"), amounts.alias("amount"), waited.cast("int").alias("hours"))

    return trips(pairs.filter("source = target"), "one", "two").union(trips(through_two, "one", "two", "three")).union(trips(through_three, "one", "two", "three", "four"))


def round_trip_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips of money in the ledger."""
    return find_round_trips(spark, read_table(spark, data_dir, "money_ledger"))


_LATER = "({b}.step, {b}.txn_id) > ({a}.step, {a}.txn_id)"
ROUND_TRIP_MONEY_SQL = f"""
WITH moves AS (
  SELECT DISTINCT ON (txn_id) txn_id, step, amount, CASE WHEN type IS NOT DISTINCT FROM 'CASH_IN' THEN nameDest ELSE nameOrig END AS s,
    CASE WHEN type IS NOT DISTINCT FROM 'CASH_IN' THEN nameOrig ELSE nameDest END AS t
  FROM money_ledger WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND amount > 0 AND NOT isnan(amount)),
p AS (
  SELECT a.s, a.t AS via, b.t, a.step AS first, b.step AS step, b.txn_id, [a.txn_id, b.txn_id] AS ids, least(a.amount, b.amount) AS amount
  FROM moves a JOIN moves b ON b.s = a.t AND {_LATER.format(a="a", b="b")} AND b.step - a.step <= {ROUND_TRIP_HOURS} WHERE a.s <> a.t AND b.s <> b.t),
q AS (
  SELECT p.s, p.via, p.t AS via2, c.t, first, c.step, c.txn_id, list_append(ids, c.txn_id) AS ids, least(p.amount, c.amount) AS amount
  FROM p JOIN moves c ON c.s = p.t AND {_LATER.format(a="p", b="c")} AND c.step - first <= {ROUND_TRIP_HOURS} WHERE p.s <> p.t AND c.t <> p.via AND c.s <> c.t)
SELECT ids AS txn_ids, s AS account, amount, CAST(step - first AS INTEGER) AS hours FROM p WHERE s = t
UNION ALL SELECT ids, s, amount, CAST(step - first AS INTEGER) FROM q WHERE s = t
UNION ALL SELECT list_append(ids, d.txn_id), q.s, least(q.amount, d.amount), CAST(d.step - first AS INTEGER)
FROM q JOIN moves d ON d.s = q.t AND d.t = q.s AND {_LATER.format(a="q", b="d")} AND d.step - first <= {ROUND_TRIP_HOURS} WHERE q.s <> q.t
"""
