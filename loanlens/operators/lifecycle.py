"""Batch life-cycle jobs: originations, payments, settlements,
restructurings, amendments, record edits, inserts and deletes.

Each job has two halves.  ``decide_*`` decides every batch row at once and
returns one outcome row per ``seq`` (accepted, reject_reason and the values
the apply step needs).  ``apply_*`` derives the changed tables from that
outcome.  The plans layer writes the outcome once and applies from the
written copy, so the decisions run once and both tables change from the
same set of accepted rows.

"In arrival order" rules become set logic over ``seq``: the first accepted
row per key is a grouped minimum, the last value per field a grouped
``max_by``, and only the funding check (see ``funding``) needs rounds.
All grouping is per loan or per borrower, never per tenant alone, so a
tenant holding a large share of a batch spreads over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.money import flat_price, hundredth, month_count, monthly_total, owed, signed_amount
from loanlens.functions.parsing import parse_date, parse_integer, parse_number
from loanlens.operators.common import dedupe_batch, named_by, tenant_link
from loanlens.operators.feed import ISSUE_SIZE, KIND_SIZE, POSTING_KINDS, posting_id
from loanlens.operators.funding import cash_after, fund_in_order, last_before, running_sum
from loanlens.operators.groups import connected_components
from loanlens.operators.quality import (WIDE, borrower_field_rules, first_failure,
                                        flat_request_rules, ledger_field_rules,
                                        loan_request_values, monthly_request_rules,
                                        payment_event_rules, restructuring_event_rules, semi_flag)
from loanlens.session import checkpoint_dir
from loanlens.sources.json_body import with_json_fields
from loanlens.sources.schemas import (ATTACHMENT, LEDGER, LOAN_STATUSES, LOANS, MONEY, MONEY_SUM,
                                      RATE)

# Texts of the postings the jobs make.
FLAT_DISBURSEMENT = "Empréstimo para cliente ID: "
MONTHLY_DISBURSEMENT = "Empréstimo para "
PAYMENT_TEXT = "Pagamento de empréstimo - Cliente: "
SETTLEMENT_TEXT = "Pagamento do empréstimo - "
OPENING_TEXT = "Saldo inicial do sistema"
OPENING_AMOUNT = "10000.00"
USER = "Usuário"
SYSTEM = "Sistema"
LOAN_CATEGORY = "Empréstimos"
PAYMENT_CATEGORY = "Pagamentos"


def _ts(now) -> Column:
    return F.lit(now).cast("timestamp")


def _date(value) -> Column:
    return F.lit(value).cast("date")


def _same(left_key: str, right_user: str, right_key: str) -> Column:
    return (F.col("user_id") == F.col(right_user)) & (F.col(left_key) == F.col(right_key))


def opening_cash(ledger: DataFrame) -> DataFrame:
    """Cash per tenant: income minus every other amount, any date."""
    return ledger.groupBy("user_id").agg(F.sum(signed_amount()).cast(MONEY_SUM).alias("cash"))


def _with_name(rows: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Add ``client_name``, the name of the borrower that ``client_id`` stands for."""
    named = named_by(borrowers, rows, {"user_id": "user_id", "client_id": "client_id"})
    names = named.select(F.col("user_id").alias("__n_user"), F.col("client_id").alias("__n_client"),
                         F.col("name").alias("client_name"))
    return rows.join(names, _same("client_id", "__n_user", "__n_client"), "left")


def _with_loan(df: DataFrame, loans: DataFrame, *cols: str) -> DataFrame:
    """Left-join the named loan columns (prefixed ``loan_``) by (user_id, loan_id)."""
    stored = named_by(loans, df, {"user_id": "user_id", "loan_id": "loan_id"})
    right = stored.select(F.col("user_id").alias("__l_user"), F.col("loan_id").alias("__l_key"),
                         F.lit(True).alias("__loan_found"),
                         *[F.col(c).alias(f"loan_{c}") for c in cols])
    out = df.join(right, _same("loan_id", "__l_user", "__l_key"), "left")
    return (out.withColumn("__loan_found", F.coalesce(F.col("__loan_found"), F.lit(False)))
            .drop("__l_user", "__l_key"))


def ledger_rows(df: DataFrame, **values: Column) -> DataFrame:
    """Shape postings as ledger rows; columns not given are NULL."""
    cols = []
    for f in LEDGER.fields:
        expr = values.get(f.name, F.lit(None))
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# --- origination ------------------------------------------------------------

def decide_originations(requests: DataFrame, borrowers: DataFrame, loans: DataFrame,
                       ledger: DataFrame, profile: str) -> DataFrame:
    """Decide loan requests under the 'flat' or 'monthly' profile.

    Checks in order: the profile's field rules; loan_id.duplicate (stored,
    or on an earlier request passing the field rules); client_id.not_found;
    and under 'flat' amount.insufficient_funds, decided in seq order per
    tenant against the cash left.
    """
    rules = flat_request_rules() if profile == "flat" else monthly_request_rules()
    parsed = loan_request_values(dedupe_batch(requests)).withColumn("__field", first_failure(rules))
    stored_ids = (named_by(loans, parsed, {"loan_id": "loan_id"})
                  .select(F.col("loan_id").alias("__stored_id")).distinct())
    first_ok = (parsed.where(F.col("__field").isNull())
                .groupBy(F.col("loan_id").alias("__fk")).agg(F.min("seq").alias("__first_seq")))
    decided = (parsed.join(stored_ids, F.col("loan_id") == F.col("__stored_id"), "left")
              .join(first_ok, F.col("loan_id") == F.col("__fk"), "left"))
    decided = semi_flag(decided, borrowers, "client_id", "__client_ok")
    dup = F.col("__stored_id").isNotNull() | (F.col("__first_seq") < F.col("seq"))
    reason = (F.when(F.col("__field").isNotNull(), F.col("__field"))
              .when(dup, F.lit("loan_id.duplicate"))
              .when(~F.col("__client_ok"), F.lit("client_id.not_found")))
    decided = decided.withColumn("reject_reason", reason).withColumn(
        "__amount_m", F.col("__amount").try_cast(MONEY)).withColumn(
        "__rate_r", F.col("__rate").try_cast(RATE))
    if profile == "flat":
        candidates = decided.where(F.col("reject_reason").isNull() & F.col("__amount_m").isNotNull()).select(
            "user_id", "seq", F.col("__amount_m").alias("amount"))
        decisions = fund_in_order(candidates, opening_cash(ledger))
        d = decisions.select(F.col("user_id").alias("__d_user"), F.col("seq").alias("__d_seq"),
                             F.col("accepted").alias("__funded"))
        decided = (decided.join(d, (F.col("user_id") == F.col("__d_user")) & (F.col("seq") == F.col("__d_seq")),
                              "left")
                  .withColumn("reject_reason", F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
                              .when(~F.coalesce(F.col("__funded"), F.lit(False)), F.lit("amount.insufficient_funds"))))
    else:
        # Without a cash check, an amount too large to be stored is refused here.
        decided = decided.withColumn("reject_reason", F.when(
            F.col("reject_reason").isNull() & F.col("__amount_m").isNull(), F.lit("amount.invalid"))
            .otherwise(F.col("reject_reason")))
    ok = F.col("reject_reason").isNull()
    decided = _with_name(decided, borrowers)
    final = flat_price(F.col("__amount_m"), F.col("__rate_r")) if profile == "flat" else F.lit(None)
    return decided.select(
        "seq", "user_id", "loan_id", ok.alias("accepted"), "reject_reason",
        F.when(ok, final).cast(MONEY).alias("final_amount"),
        "client_id", F.col("__amount_m").alias("amount"), F.col("__rate_r").alias("interest_rate"),
        F.col("__start").alias("start_date"), F.col("__due").alias("due_date"), "notes",
        "client_name")


def apply_originations(decided: DataFrame, profile: str, now) -> tuple[DataFrame, DataFrame]:
    """New loans and their disbursement postings from decided requests."""
    acc = decided.where(F.col("accepted"))
    new_loans = acc.select(
        "loan_id", "user_id", "client_id", "amount", "interest_rate", "final_amount", "start_date",
        "due_date", F.lit(None).cast("date").alias("payment_date"),
        F.lit(None).cast(MONEY).alias("payment_amount"), "notes", F.lit("active").alias("status"),
        _ts(now).alias("created_at"), _ts(now).alias("updated_at"))
    if profile == "flat":
        postings = ledger_rows(
            acc, txn_id=posting_id("origination_flat"), user_id=F.col("user_id"),
            type=F.lit("expense"), amount=F.col("amount"),
            description=F.concat(F.lit(FLAT_DISBURSEMENT), F.col("client_id").cast("string")),
            txn_date=F.col("start_date"), responsible=F.lit(USER),
            created_at=_ts(now), updated_at=_ts(now))
    else:
        postings = ledger_rows(
            acc, txn_id=posting_id("origination_monthly"), user_id=F.col("user_id"),
            type=F.lit("income"), amount=F.col("amount"),
            description=F.concat(F.lit(MONTHLY_DISBURSEMENT), F.col("client_name")),
            category=F.lit(LOAN_CATEGORY), txn_date=F.col("start_date"),
            client_id=F.col("client_id"), loan_id=F.col("loan_id"),
            created_at=_ts(now), updated_at=_ts(now))
    return new_loans, postings


def check_funding(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requests whose amount is a number > 0, accepted in seq order per tenant
    while they fit the cash left; ``cash_after`` is the cash left after each."""
    parsed = (dedupe_batch(requests)
              .withColumn("amount", parse_number("amount", WIDE).try_cast(MONEY))
              .where(F.col("amount") > 0)
              .select("user_id", "seq", "amount"))
    opening = opening_cash(ledger)
    decisions = fund_in_order(parsed, opening)
    merged = parsed.join(decisions, ["user_id", "seq"], "inner")
    return cash_after(merged, opening).select("seq", "user_id", "amount", "accepted", "cash_after")


# --- payments and settlements -------------------------------------------------

def decide_payments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Payments under the single-book profile, per loan in seq order.

    A payment is refused by the presence rules, an unknown loan, or a loan
    that is not active or that an earlier accepted payment closed.  It closes
    the loan when its type is exactly 'full' or it covers what the loan owes;
    partial payments never lower what is owed.
    """
    pays = dedupe_batch(payments).withColumn("__field", first_failure(payment_event_rules()))
    pays = _with_loan(pays, loans, "status", "final_amount", "amount", "client_id")
    loan_owed = owed("loan_final_amount", "loan_amount")
    candidate = (F.col("__field").isNull() & F.col("__loan_found")
                 & (F.col("loan_status") == "active"))
    closes = (F.col("payment_type") == "full") | (F.col("payment_amount") >= loan_owed)
    pays = (pays.withColumn("__cand", F.coalesce(candidate, F.lit(False)))
            .withColumn("__closes", F.coalesce(closes, F.lit(False))))
    first_close = (pays.where(F.col("__cand") & F.col("__closes"))
                   .groupBy(F.col("user_id").alias("__c_user"), F.col("loan_id").alias("__c_loan"))
                   .agg(F.min("seq").alias("__close_seq")))
    j = pays.join(first_close, _same("loan_id", "__c_user", "__c_loan"), "left")
    closed_before = F.col("__close_seq").isNotNull() & (F.col("seq") > F.col("__close_seq"))
    reason = (F.when(F.col("__field").isNotNull(), F.col("__field"))
              .when(~F.col("__loan_found"), F.lit("loan_id.not_found"))
              .when((F.col("loan_status") != "active") | F.col("loan_status").isNull() | closed_before,
                    F.lit("loan.not_active")))
    j = j.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return j.select(
        "seq", "user_id", "loan_id", ok.alias("accepted"), "reject_reason",
        (ok & F.col("__closes")).alias("closes_loan"),
        F.when(ok, F.col("payment_amount")).cast(MONEY).alias("posted_amount"),
        "payment_date", loan_owed.alias("owed"), F.col("loan_client_id").alias("client_id"))


def paid_loans(decided: DataFrame, loans: DataFrame, now) -> DataFrame:
    """Loans with the last accepted payment recorded; closed ones are paid with payment_amount = owed."""
    acc = decided.where(F.col("accepted"))
    last = (acc.groupBy(F.col("user_id").alias("__p_user"), F.col("loan_id").alias("__p_loan"))
            .agg(F.max_by(F.struct("posted_amount", "payment_date"), F.col("seq")).alias("__last"),
                 F.max(F.col("closes_loan").cast("int")).alias("__closed"),
                 F.first("owed").alias("__owed")))
    j = loans.join(last, _same("loan_id", "__p_user", "__p_loan"), "left")
    hit = F.col("__p_loan").isNotNull()
    closed = hit & (F.col("__closed") == 1)
    return (j.withColumn("payment_amount", F.when(closed, F.col("__owed"))
                         .when(hit, F.col("__last").getField("posted_amount"))
                         .otherwise(F.col("payment_amount")))
            .withColumn("payment_date", F.when(hit, F.col("__last").getField("payment_date"))
                        .otherwise(F.col("payment_date")))
            .withColumn("status", F.when(closed, F.lit("paid")).otherwise(F.col("status")))
            .withColumn("updated_at", F.when(hit, _ts(now)).otherwise(F.col("updated_at")))
            .select(*LOANS.fieldNames()))


def payment_postings(decided: DataFrame, borrowers: DataFrame, now) -> DataFrame:
    """One income posting per accepted payment."""
    return ledger_rows(
        _with_name(decided.where(F.col("accepted")), borrowers), txn_id=posting_id("payment"), user_id=F.col("user_id"), type=F.lit("income"),
        amount=F.col("posted_amount"),
        description=F.concat(F.lit(PAYMENT_TEXT), F.coalesce(F.col("client_name"), F.lit(""))),
        txn_date=F.col("payment_date"), responsible=F.lit(USER),
        created_at=_ts(now), updated_at=_ts(now))


def decide_settlements(settlements: DataFrame, loans: DataFrame, profile: str, as_of) -> DataFrame:
    """Settlements in seq order: the first request naming an active loan
    settles it.  'flat' settles for what the loan owes on ``as_of``;
    'monthly' for the given amount, or the monthly-interest payoff on the
    settle date when the amount is NULL or 0."""
    s = dedupe_batch(settlements)
    s = _with_loan(s, loans, "status", "final_amount", "amount", "interest_rate", "start_date",
                   "client_id")
    first = (s.where(F.col("__loan_found"))
             .groupBy(F.col("user_id").alias("__f_user"), F.col("loan_id").alias("__f_loan"))
             .agg(F.min("seq").alias("__first_seq")))
    j = s.join(first, _same("loan_id", "__f_user", "__f_loan"), "left")
    not_active = F.coalesce(F.col("loan_status") != "active", F.lit(True))
    if profile == "flat":
        amount = owed("loan_final_amount", "loan_amount")
        settle_date = _date(as_of)
        extra = []
    else:
        settle_date = F.coalesce(F.col("payment_date"), _date(as_of))
        payoff = monthly_total("loan_amount", "loan_interest_rate",
                               month_count("loan_start_date", settle_date))
        given = F.col("payment_amount")
        amount = F.when(given.isNull() | (given == 0), payoff).otherwise(given)
        extra = [(~(amount > 0), "payment_amount.positive")]
    rules = [(~F.col("__loan_found"), "loan_id.not_found"),
             (F.col("seq") > F.col("__first_seq"), "loan_id.duplicate"),
             (not_active, "loan.not_active")] + extra
    j = j.withColumn("reject_reason", first_failure(rules))
    ok = F.col("reject_reason").isNull()
    return j.select("seq", "user_id", "loan_id", ok.alias("accepted"), "reject_reason",
                    F.when(ok, settle_date).alias("settle_date"),
                    F.when(ok, amount).cast(MONEY).alias("settled_amount"),
                    F.col("loan_client_id").alias("client_id"))


def settled_loans(decided: DataFrame, loans: DataFrame, profile: str, now) -> DataFrame:
    acc = decided.where(F.col("accepted"))
    right = acc.select(F.col("user_id").alias("__s_user"), F.col("loan_id").alias("__s_loan"),
                       F.col("settle_date").alias("__date"), F.col("settled_amount").alias("__amount"))
    j = loans.join(right, _same("loan_id", "__s_user", "__s_loan"), "left")
    hit = F.col("__s_loan").isNotNull()
    new_loans = (j.withColumn("status", F.when(hit, F.lit("paid")).otherwise(F.col("status")))
                 .withColumn("payment_date", F.when(hit, F.col("__date")).otherwise(F.col("payment_date")))
                 .withColumn("updated_at", F.when(hit, _ts(now)).otherwise(F.col("updated_at"))))
    if profile == "monthly":
        new_loans = new_loans.withColumn(
            "payment_amount", F.when(hit, F.col("__amount")).otherwise(F.col("payment_amount")))
    return new_loans.select(*LOANS.fieldNames())


def settlement_postings(decided: DataFrame, borrowers: DataFrame, profile: str, now) -> DataFrame:
    """One posting per settled loan: an income under 'flat', a linked expense under 'monthly'."""
    named = _with_name(decided.where(F.col("accepted")), borrowers)
    text = F.concat(F.lit(SETTLEMENT_TEXT), F.coalesce(F.col("client_name"), F.lit("")))
    if profile == "flat":
        return ledger_rows(
            named, txn_id=posting_id("settlement_flat"), user_id=F.col("user_id"),
            type=F.lit("income"), amount=F.col("settled_amount"), description=text,
            txn_date=F.col("settle_date"), responsible=F.lit(SYSTEM),
            created_at=_ts(now), updated_at=_ts(now))
    return ledger_rows(
        named, txn_id=posting_id("settlement_monthly"), user_id=F.col("user_id"),
        type=F.lit("expense"), amount=F.col("settled_amount"), description=text,
        category=F.lit(PAYMENT_CATEGORY), txn_date=F.col("settle_date"),
        client_id=F.col("client_id"), loan_id=F.col("loan_id"),
        created_at=_ts(now), updated_at=_ts(now))


# --- restructurings and amendments ---------------------------------------------

def decide_restructurings(restructurings: DataFrame, loans: DataFrame) -> DataFrame:
    r = dedupe_batch(restructurings)
    r = _with_loan(r, loans)
    status = F.col("status")
    rules = restructuring_event_rules() + [
        (~F.col("__loan_found"), "loan_id.not_found"),
        (status.isNotNull() & ~status.isin(*LOAN_STATUSES), "status.invalid"),
    ]
    r = r.withColumn("reject_reason", first_failure(rules))
    return r.select("seq", "user_id", "loan_id", F.col("reject_reason").isNull().alias("accepted"),
                    "reject_reason", "remaining_amount", "notes", "due_date", "interest_rate", "status")


def _last_given(field: str) -> Column:
    """The value of ``field`` on the latest row (by seq) where it is not NULL."""
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("seq"))).alias(field)


def apply_field_edits(loans: DataFrame, edits: DataFrame, fields: dict[str, str], now,
                      reprice: bool = False) -> DataFrame:
    """Merge accepted per-loan edits into loans: for each loan column, the last
    non-NULL edit value (by seq) wins; other columns keep their stored value.

    ``fields`` maps loan columns to edit columns.
    """
    per_loan = (edits.where(F.col("accepted"))
                .select("user_id", "loan_id", "seq", *[F.col(src).alias(f"__e_{dst}")
                                                       for dst, src in fields.items()])
                .groupBy(F.col("user_id").alias("__e_user"), F.col("loan_id").alias("__e_loan"))
                .agg(*[_last_given(f"__e_{dst}") for dst in fields]))
    j = loans.join(per_loan, _same("loan_id", "__e_user", "__e_loan"), "left")
    hit = F.col("__e_loan").isNotNull()
    for dst in fields:
        j = j.withColumn(dst, F.when(hit, F.coalesce(F.col(f"__e_{dst}").cast(LOANS[dst].dataType),
                                                     F.col(dst))).otherwise(F.col(dst)))
    if reprice:
        j = j.withColumn("final_amount", F.when(hit, flat_price()).otherwise(F.col("final_amount")))
    j = j.withColumn("updated_at", F.when(hit, _ts(now)).otherwise(F.col("updated_at")))
    return j.select(*LOANS.fieldNames())


RESTRUCTURE_FIELDS = {"final_amount": "remaining_amount", "notes": "notes", "due_date": "due_date",
                      "interest_rate": "interest_rate", "status": "status"}

LOAN_EDIT_KEYS = ("amount", "interest_rate", "due_date", "status", "client_id", "notes")


def _price_fits(amount: Column, rate: Column) -> Column:
    wide = F.round(amount.cast(MONEY_SUM) * (F.lit(100) + rate) * hundredth(), 2)
    return wide.try_cast(MONEY).isNotNull()


def _refuse_joint_price(edits: DataFrame) -> DataFrame:
    """Refuse accepted edits of amount or rate where the highest of each, taken
    together, give the loan a price too large to store: later edits of one
    field may meet earlier edits of the other."""
    passing = edits.where(F.col("reject_reason").isNull())
    highest = (passing.groupBy(F.col("user_id").alias("__m_user"), F.col("loan_id").alias("__m_loan"))
               .agg(F.max(F.greatest("loan_amount", "__amount")).alias("__m_amount"),
                    F.max(F.greatest("loan_interest_rate", "__rate")).alias("__m_rate")))
    too_large = highest.where(~_price_fits(F.col("__m_amount"), F.col("__m_rate")))
    joined = edits.join(too_large, _same("loan_id", "__m_user", "__m_loan"), "left")
    refused = F.col("__m_loan").isNotNull() & (F.col("b_amount").isNotNull() | F.col("b_interest_rate").isNotNull())
    return joined.withColumn("reject_reason", F.coalesce("reject_reason", F.when(refused, F.lit("amount.invalid"))))


def decide_loan_edits(changes: DataFrame, loans: DataFrame, borrowers: DataFrame,
                      repriced: bool = False) -> DataFrame:
    """Loan edits (op 'update', target 'loan').  Where loans are ``repriced``, an
    edit that gives a price too large to store is refused as amount.invalid."""
    e = (dedupe_batch(changes).where((F.col("op") == "update") & (F.col("target") == "loan"))
         .withColumn("loan_id", F.col("record_id")))
    e = with_json_fields(e, LOAN_EDIT_KEYS, prefix="b_")
    e = _with_loan(e, loans, "amount", "interest_rate")
    e = (e.withColumn("__amount", parse_number("b_amount", WIDE))
         .withColumn("__rate", parse_number("b_interest_rate", WIDE))
         .withColumn("__due", parse_date("b_due_date"))
         .withColumn("__client", parse_integer("b_client_id")))
    e = semi_flag(e, borrowers, F.col("__client"), "__client_ok", "client_id")
    unknown = F.col("b_unknown_keys")
    given = {k: F.col(f"b_{k}").isNotNull() for k in LOAN_EDIT_KEYS}
    rules = [
        (~F.col("__loan_found"), "record_id.not_found"),
        (~F.col("b_parsed"), "body.malformed"),
        (F.size(unknown) > 0, "__unknown__"),
        (given["amount"] & (F.col("__amount").isNull() | (F.col("__amount") <= 0)
                            | F.col("__amount").try_cast(MONEY).isNull()), "amount.invalid"),
        (given["interest_rate"] & (F.col("__rate").isNull() | (F.col("__rate") < 0)
                                   | (F.col("__rate") > 999.99)), "interest_rate.invalid"),
        (given["due_date"] & F.col("__due").isNull(), "due_date.invalid"),
        (given["status"] & ~F.col("b_status").isin(*LOAN_STATUSES), "status.invalid"),
        (given["client_id"] & ~F.coalesce(F.col("__client_ok"), F.lit(False)), "client_id.not_found"),
    ]
    if repriced:
        own = _price_fits(F.coalesce(F.col("__amount"), F.col("loan_amount")),
                          F.coalesce(F.col("__rate"), F.col("loan_interest_rate")))
        rules.append(((given["amount"] | given["interest_rate"]) & ~own, "amount.invalid"))
    reason = _reason_with_unknown(rules, unknown)
    e = e.withColumn("reject_reason", reason)
    if repriced:
        e = _refuse_joint_price(e)
    return e.select(
        "seq", "user_id", "loan_id", F.col("reject_reason").isNull().alias("accepted"), "reject_reason",
        F.col("__amount").try_cast(MONEY).alias("amount"), F.col("__rate").try_cast(RATE).alias("interest_rate"),
        F.col("__due").alias("due_date"), F.col("b_status").alias("status"),
        F.col("__client").alias("client_id"), F.col("b_notes").alias("notes"))


def _reason_with_unknown(rules, unknown: Column) -> Column:
    out = None
    for failed, reason in rules:
        cond = F.coalesce(failed, F.lit(False))
        value = (F.concat(F.element_at(unknown, 1), F.lit(".unknown")) if reason == "__unknown__"
                 else F.lit(reason))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.lit(None).cast("string"))


AMEND_FIELDS = {k: k for k in LOAN_EDIT_KEYS}


def copy_amounts_to_ledger(ledger: DataFrame, changed_loans: DataFrame, now) -> DataFrame:
    """Per-month profile amendment: every ledger row linked to a loan whose
    amount changed takes the new amount (repayments included, as the
    per-month application does)."""
    right = changed_loans.select(F.col("user_id").alias("__a_user"), F.col("loan_id").alias("__a_loan"),
                                 F.col("amount").alias("__a_amount"))
    j = ledger.join(right, tenant_link(ledger, "loan_id", "__a_user", "__a_loan"), "left")
    hit = F.col("__a_loan").isNotNull() & (F.col("amount") != F.col("__a_amount"))
    return (j.withColumn("amount", F.when(hit, F.col("__a_amount")).otherwise(F.col("amount")))
            .withColumn("updated_at", F.when(hit, _ts(now)).otherwise(F.col("updated_at")))
            .select(*ledger.columns))


# --- borrower and ledger record edits ------------------------------------------

BORROWER_EDIT_KEYS = ("name", "email", "phone", "document", "address", "notes", "status")
LEDGER_EDIT_KEYS = ("type", "amount", "description", "category", "date", "client_id", "loan_id")
BORROWER_INSERT_KEYS = ("name", "email", "phone", "document", "address", "notes")


# Fields whose value only one borrower may hold at a time.
BORROWER_UNIQUE = ("document", "email")


def _other_holders(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """(seq, one count per unique field): the other borrowers that hold the edit's value just then.

    ``edits`` has every borrower's values before the edit (``h_``) and with it (``m_``), and
    whether it takes effect (``__ok``).  A value taken counts one more holder from then
    on and a value given up one less, so a running sum per value tells its holders.
    """
    marks = []
    for field in BORROWER_UNIQUE:
        old, new = F.col(f"h_{field}"), F.col(f"m_{field}")
        moves = F.col("__ok") & ~new.eqNullSafe(old)
        own = F.when(new == old, 1).otherwise(0)
        for value, at, delta in ((new, 2 * F.col("seq"), 0), (F.when(moves, new), 2 * F.col("seq") + 1, 1),
                                 (F.when(moves, old), 2 * F.col("seq") + 1, -1)):
            marks.append(F.struct(F.lit(field).alias("field"), value.alias("value"), at.alias("at"),
                                  F.lit(delta).cast("long").alias("delta"), own.alias("own")))
    marks = (edits.select(F.explode(F.array(*marks)).alias("mark")).select("mark.*")
             .where(F.col("value").isNotNull()))
    held = running_sum(marks.unionByName(stored), ["field", "value"], "at", "delta", "held", out_type="long")
    asked = held.where((F.col("at") >= 0) & (F.col("at") % 2 == 0))
    return asked.groupBy(F.shiftright("at", 1).alias("__a_seq")).agg(
        *[F.max(F.when(F.col("field") == f, F.col("held") - F.col("own"))).alias(f"__others_{f}")
          for f in BORROWER_UNIQUE])


def decide_record_edits(changes: DataFrame, borrowers: DataFrame, ledger: DataFrame,
                       loans: DataFrame) -> DataFrame:
    """Field edits (op 'update') of borrowers and ledger rows.

    Edits are decided in seq order, each on what the earlier accepted ones left.
    Edits of borrowers depend on each other through documents and e-mails; see
    :func:`_decide_borrower_edits`.  A ledger row depends on its own edits only, and
    an accepted edit leaves a row that passes every rule, so the sequence
    collapses: until the first acceptance an edit is decided on the stored row
    with its own fields merged; after it, only its own fields can fail.  So the
    first accepted seq is a grouped minimum, and no per-record loop is needed.
    """
    return _decide_borrower_edits(_edits_of(changes, "borrower"), borrowers).unionByName(
        decide_ledger_edits(changes, ledger, borrowers, loans))


def _edits_of(changes: DataFrame, target: str) -> DataFrame:
    return dedupe_batch(changes).where((F.col("op") == "update") & (F.col("target") == target))


def _collapse(e: DataFrame, rules_on: callable, unknown: Column, found: Column) -> DataFrame:
    """Shared sequencing of record edits; ``rules_on(merged)`` builds the rules
    for the record with the edit merged on the stored values (merged=True) or
    on an already valid record (merged=False)."""
    head = [(~found, "record_id.not_found"), (~F.col("b_parsed"), "body.malformed"),
            (F.size(unknown) > 0, "__unknown__")]
    e = (e.withColumn("__on_stored", _reason_with_unknown(head + rules_on(True), unknown))
         .withColumn("__on_valid", _reason_with_unknown(head + rules_on(False), unknown)))
    first = (e.where(F.col("__on_stored").isNull())
             .groupBy(F.col("target").alias("__g_target"), F.col("user_id").alias("__g_user"),
                      F.col("record_id").alias("__g_record"))
             .agg(F.min("seq").alias("__first_ok")))
    j = e.join(first, (F.col("target") == F.col("__g_target")) & (F.col("user_id") == F.col("__g_user"))
               & (F.col("record_id") == F.col("__g_record")), "left")
    after = F.col("__first_ok").isNotNull() & (F.col("seq") > F.col("__first_ok"))
    return j.withColumn("reject_reason", F.when(after, F.col("__on_valid")).otherwise(F.col("__on_stored")))


def _pick(given: Column, new: Column, stored: Column, merged: bool) -> Column:
    """The field value an edit is decided on; NULL-safe 'unchanged' when the
    record is already valid and the edit does not give the field."""
    return F.when(given, new).otherwise(stored if merged else F.lit(None))


def _field_reasons(prefix: str) -> tuple[Column, Column]:
    """What is wrong with each field of a borrower, in the order in which rules are checked (null
    where it is right), and whether the edit gives the field."""
    rules = borrower_field_rules(**{k: F.col(f"{prefix}{k}") for k in BORROWER_EDIT_KEYS})
    order = list(dict.fromkeys(reason.partition(".")[0] for _, reason in rules))
    return F.array(*[first_failure([(failed, reason) for failed, reason in rules if reason.startswith(f"{k}.")])
                     for k in order]), F.array(*[F.col(f"b_{k}").isNotNull() for k in order])


def _decide_in_order(edits: pd.DataFrame) -> pd.DataFrame:
    """Go through the edits of one group one by one; documents and e-mails count their holders."""
    borrowers, holders, reasons = {}, {}, []
    edits = edits.sort_values("seq")
    for edit in edits.itertuples(index=False):
        key = edit.user_id, edit.record_id
        wrong, held = borrowers.setdefault(key, (edit.stored_wrong, edit.stored_unique))
        merged = [new if given else old for given, new, old in zip(edit.given, edit.given_wrong, wrong)]
        values = [old if new is None else new for new, old in zip(edit.given_unique, held)]
        for field, (stored, given) in enumerate(zip(edit.stored_holders, edit.given_holders)):
            holders.setdefault((field, edit.stored_unique[field]), stored)
            holders.setdefault((field, edit.given_unique[field]), given)
        taken = [f"{name}.duplicate" for field, name in enumerate(BORROWER_UNIQUE) if values[field] is not None
                 and holders[field, values[field]] > (values[field] == held[field])]
        reason = next((r for r in (edit.unfit, *merged, *taken) if r is not None), None)
        reasons.append(reason)
        if reason is None:
            borrowers[key] = merged, values
            for field in range(len(BORROWER_UNIQUE)):
                holders[field, held[field]] -= 1
                holders[field, values[field]] += 1
    return pd.DataFrame({"seq": edits["seq"], "reason": pd.Series(reasons, index=edits.index, dtype="object")})


def _groups_of_edits(edits: DataFrame) -> DataFrame:
    """Add ``__group``: edits of different groups share no borrower, document or e-mail, not even through others."""
    node = F.xxhash64(F.lit("borrower"), "user_id", "record_id")
    values = F.array(*[F.xxhash64(F.lit(field), F.col(f"{side}_{field}")) for field in BORROWER_UNIQUE for side in "sb"])
    groups = connected_components(edits.select(node.alias("node"), F.explode(values).alias("low")))
    groups = groups.select(F.col("node").alias("__node"), F.col("low").alias("__low"))
    return (edits.withColumn("__node", node).join(groups, "__node", "left")
            .withColumn("__group", F.coalesce("__low", "__node")).drop("__node", "__low"))


def _decide_groups(edits: DataFrame, holders: DataFrame) -> DataFrame:
    """(seq, reason) of edits with ``__group``, each group decided in order by one task."""
    given_wrong, given = _field_reasons("b_")
    stored_wrong, _ = _field_reasons("s_")
    rows = edits.withColumn("given", given)
    counts = {"b": [], "s": []}
    for field in BORROWER_UNIQUE:
        of = holders.where(F.col("field") == field).select(F.col("value").alias("__value"), F.col("delta").alias("__count"))
        for side in counts:
            rows = (rows.join(of, F.col(f"{side}_{field}") == F.col("__value"), "left")
                    .withColumn(f"__{side}_{field}", F.coalesce("__count", F.lit(0))).drop("__value", "__count"))
            counts[side].append(f"__{side}_{field}")
    unfit = _reason_with_unknown([(~F.col("__found"), "record_id.not_found"), (~F.col("b_parsed"), "body.malformed"),
                                  (F.size("b_unknown_keys") > 0, "__unknown__")], F.col("b_unknown_keys"))
    rows = rows.select(
        "__group", "seq", "user_id", "record_id", "given", unfit.alias("unfit"), given_wrong.alias("given_wrong"),
        stored_wrong.alias("stored_wrong"), F.array(*counts["b"]).alias("given_holders"), F.array(*counts["s"]).alias("stored_holders"),
        F.array(*[f"b_{k}" for k in BORROWER_UNIQUE]).alias("given_unique"),
        F.array(*[f"s_{k}" for k in BORROWER_UNIQUE]).alias("stored_unique"))
    return rows.groupBy("__group").applyInPandas(_decide_in_order, "seq long, reason string")


# Edits that still depend on each other after so many passes are decided group by group,
PASSES = 2
# unless a group has more edits than this: such a group goes on by passes.
LARGEST_GROUP = 100_000


def _decide_borrower_edits(e: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Decide borrower edits one after another, most of them without going through them one by one.

    Every edit is decided on the assumption of which earlier ones were accepted, first
    none, then those that the last pass accepted, until a pass confirms its own
    assumption.  An edit depends on earlier ones only, so each pass settles at
    least one more of a chain of dependent edits, and the confirmed answer is that of
    the sequence.  Chains are short as a rule.  Where some are longer, the groups of
    edits they lie in are small, and each is gone through in order.
    """
    e = with_json_fields(e, BORROWER_EDIT_KEYS, prefix="b_")
    edited = named_by(borrowers, e, {"user_id": "user_id", "client_id": "record_id"})
    stored = edited.select(F.col("user_id").alias("__s_user"), F.col("client_id").alias("__s_key"),
                           F.lit(True).alias("__found"),
                           *[F.col(k).alias(f"s_{k}") for k in BORROWER_EDIT_KEYS])
    e = e.join(stored, (F.col("user_id") == F.col("__s_user")) & (F.col("record_id") == F.col("__s_key")),
               "left").withColumn("__found", F.coalesce(F.col("__found"), F.lit(False)))
    checkpoint_dir(e.sparkSession)
    e = e.drop("__s_user", "__s_key", "body").withColumn("__ok", F.lit(False)).checkpoint()

    holders = None
    for field in BORROWER_UNIQUE:
        values = e.select(F.explode(F.array(f"b_{field}", f"s_{field}")).alias("value")).distinct()
        # Stored holders come before every edit.
        count = (named_by(borrowers, values, {field: "value"}).groupBy(F.col(field).alias("value"))
                 .agg(F.count(F.lit(1)).alias("delta"))
                 .select(F.lit(field).alias("field"), "value", F.lit(-1).cast("long").alias("at"), "delta",
                         F.lit(0).alias("own")))
        holders = count if holders is None else holders.unionByName(count)
    holders = holders.checkpoint()

    def result(rows: DataFrame) -> DataFrame:
        return rows.select("seq", "target", "user_id", "record_id", F.col("reject_reason").isNull().alias("accepted"),
                           "reject_reason", F.to_json(F.struct(*[F.col(f"b_{k}").alias(k) for k in BORROWER_EDIT_KEYS]))
                           .alias("changes"))

    merged = {k: F.col(f"m_{k}") for k in BORROWER_EDIT_KEYS}
    rules = [(~F.col("__found"), "record_id.not_found"), (~F.col("b_parsed"), "body.malformed"),
             (F.size("b_unknown_keys") > 0, "__unknown__"), *borrower_field_rules(**merged),
             *[(F.col(f"__others_{f}") > 0, f"{f}.duplicate") for f in BORROWER_UNIQUE]]
    done, passes = None, 0
    while True:
        now = last_before(e, ["user_id", "record_id"], "seq",
                          {f"h_{k}": F.when(F.col("__ok"), F.col(f"b_{k}")) for k in BORROWER_EDIT_KEYS})
        for k in BORROWER_EDIT_KEYS:
            now = (now.withColumn(f"h_{k}", F.coalesce(f"h_{k}", f"s_{k}"))
                   .withColumn(f"m_{k}", F.coalesce(f"b_{k}", f"h_{k}")))
        decided = (now.join(_other_holders(now, holders), F.col("seq") == F.col("__a_seq"), "left")
                   .withColumn("reject_reason", _reason_with_unknown(rules, F.col("b_unknown_keys")))
                   .select(*e.columns, "reject_reason").checkpoint())
        accepted, passes = F.col("reject_reason").isNull(), passes + 1
        if decided.where(accepted != F.col("__ok")).isEmpty():
            return result(decided) if done is None else done.unionByName(result(decided))
        if passes == PASSES:
            grouped = _groups_of_edits(decided)
            sizes = (grouped.groupBy("__group").agg(F.count(F.lit(1)).alias("__size"), F.max(accepted != F.col("__ok")).alias("__open")))
            grouped = grouped.join(sizes, "__group").checkpoint()
            in_order = F.col("__open") & (F.col("__size") <= LARGEST_GROUP)
            reasons = _decide_groups(grouped.where(in_order), holders).withColumnRenamed("seq", "__seq")
            done = result(grouped.where(~F.col("__open"))).unionByName(result(
                grouped.where(in_order).drop("reject_reason").join(reasons, F.col("seq") == F.col("__seq"))
                .withColumnRenamed("reason", "reject_reason")))
            decided = grouped.where(F.col("__open") & ~in_order).select(*decided.columns)
        e = decided.withColumn("__ok", accepted).drop("reject_reason")


def decide_ledger_edits(changes: DataFrame, ledger: DataFrame, borrowers: DataFrame,
                        loans: DataFrame) -> DataFrame:
    """The part of :func:`decide_record_edits` that edits ledger rows."""
    e = with_json_fields(_edits_of(changes, "ledger"), LEDGER_EDIT_KEYS, prefix="b_")
    edited = named_by(ledger, e, {"user_id": "user_id", "txn_id": "record_id"})
    stored = edited.select(F.col("user_id").alias("__s_user"), F.col("txn_id").alias("__s_key"),
                           F.lit(True).alias("__found"), F.col("type").alias("s_type"),
                           F.col("amount").alias("s_amount"), F.col("description").alias("s_description"),
                           F.col("category").alias("s_category"), F.col("txn_date").alias("s_date"),
                           F.col("client_id").alias("s_client_id"), F.col("loan_id").alias("s_loan_id"))
    e = e.join(stored, (F.col("user_id") == F.col("__s_user")) & (F.col("record_id") == F.col("__s_key")),
               "left").withColumn("__found", F.coalesce(F.col("__found"), F.lit(False)))
    given = {k: F.col(f"b_{k}").isNotNull() for k in LEDGER_EDIT_KEYS}
    e = (e.withColumn("n_amount", parse_number("b_amount", WIDE).try_cast(MONEY))
         .withColumn("n_date", parse_date("b_date"))
         .withColumn("n_client_id", parse_integer("b_client_id"))
         .withColumn("n_loan_id", parse_integer("b_loan_id")))
    merged_client = F.when(given["client_id"], F.col("n_client_id")).otherwise(F.col("s_client_id"))
    merged_loan = F.when(given["loan_id"], F.col("n_loan_id")).otherwise(F.col("s_loan_id"))
    e = semi_flag(e, borrowers, merged_client, "__client_ok", "client_id")
    e = semi_flag(e, loans, merged_loan, "__loan_ok", "loan_id")

    def rules_on(merged: bool):
        def v(k, new, old):
            return _pick(given[k], new, old, merged)

        rules = ledger_field_rules(
            type_=v("type", F.col("b_type"), F.col("s_type")),
            amount=v("amount", F.col("n_amount"), F.col("s_amount")),
            description=v("description", F.col("b_description"), F.col("s_description")),
            category=v("category", F.col("b_category"), F.col("s_category")),
            txn_date=v("date", F.col("n_date"), F.col("s_date")))
        field_of = {"type": "type", "amount": "amount", "description": "description",
                    "category": "category", "txn_date": "date"}
        if not merged:
            rules = [(given[field_of[r.split(".")[0]]] & c, r) for c, r in rules]
        client_bad = ((given["client_id"] & F.col("n_client_id").isNull())
                      | (merged_client.isNotNull() & ~F.col("__client_ok")))
        loan_bad = ((given["loan_id"] & F.col("n_loan_id").isNull())
                    | (merged_loan.isNotNull() & ~F.col("__loan_ok")))
        if not merged:
            client_bad = given["client_id"] & client_bad
            loan_bad = given["loan_id"] & loan_bad
        return rules + [(client_bad, "client_id.not_found"), (loan_bad, "loan_id.not_found")]

    j = _collapse(e, rules_on, F.col("b_unknown_keys"), F.col("__found"))
    changes = F.to_json(F.struct(
        F.col("b_type").alias("type"), F.col("n_amount").alias("amount"),
        F.col("b_description").alias("description"), F.col("b_category").alias("category"),
        F.col("n_date").alias("txn_date"), F.col("n_client_id").alias("client_id"),
        F.col("n_loan_id").alias("loan_id")))
    return j.select("seq", "target", "user_id", "record_id",
                    F.col("reject_reason").isNull().alias("accepted"), "reject_reason",
                    changes.alias("changes"))


_BORROWER_EDITS = ", ".join(f"{k} string" for k in BORROWER_EDIT_KEYS)
_LEDGER_EDITS = ("type string, amount decimal(15,2), description string, category string, "
                 "txn_date date, client_id long, loan_id long")


def apply_record_edits(decided: DataFrame, rows: DataFrame, target: str, now) -> DataFrame:
    """Borrowers or ledger ``rows`` with the accepted edits of that ``target`` merged (last
    value per field by seq wins); changed rows get ``updated_at = now``."""
    key, schema = ("client_id", _BORROWER_EDITS) if target == "borrower" else ("txn_id", _LEDGER_EDITS)
    edits = (decided.where(F.col("accepted") & (F.col("target") == target))
             .select(F.col("user_id").alias("__user"), F.col("record_id").alias("__key"), "seq",
                     F.from_json("changes", schema).alias("c")))
    return _merge_edits(rows, edits, key, now)


def _merge_edits(table: DataFrame, edits: DataFrame, key: str, now) -> DataFrame:
    fields = edits.schema["c"].dataType.fieldNames()
    per = (edits.groupBy(F.col("__user").alias("__e_user"), F.col("__key").alias("__e_key"))
           .agg(*[F.max_by(F.col(f"c.{f}"), F.when(F.col(f"c.{f}").isNotNull(), F.col("seq"))).alias(f"__e_{f}")
                  for f in fields]))
    j = table.join(per, (F.col("user_id") == F.col("__e_user")) & (F.col(key) == F.col("__e_key")), "left")
    hit = F.col("__e_key").isNotNull()
    for f in fields:
        j = j.withColumn(f, F.when(hit, F.coalesce(F.col(f"__e_{f}").cast(table.schema[f].dataType),
                                                   F.col(f))).otherwise(F.col(f)))
    j = j.withColumn("updated_at", F.when(hit, _ts(now)).otherwise(F.col("updated_at")))
    return j.select(*table.columns)


# --- borrower inserts --------------------------------------------------------

def _insert_rows(changes: DataFrame) -> DataFrame:
    e = dedupe_batch(changes).where((F.col("op") == "insert") & (F.col("target") == "borrower"))
    return with_json_fields(e, BORROWER_INSERT_KEYS, prefix="b_")


def _field_reason() -> Column:
    rules = borrower_field_rules(*[F.col(f"b_{k}") for k in BORROWER_INSERT_KEYS])
    return first_failure(rules)


def _taken(e: DataFrame, borrowers: DataFrame, field: str, flag: str) -> DataFrame:
    """Adds ``flag``: the insert's ``field`` value is held by a stored borrower
    of any tenant, or by an earlier insert that passes the field rules."""
    stored = (named_by(borrowers, e, {field: f"b_{field}"}).select(F.col(field).alias("__t_value"))
              .distinct().withColumn("__t_stored", F.lit(True)))
    earlier = (e.where(F.col("__fields_ok") & F.col(f"b_{field}").isNotNull())
               .groupBy(F.col(f"b_{field}").alias("__t_evalue"))
               .agg(F.min("seq").alias("__t_first")))
    j = (e.join(stored, F.col(f"b_{field}") == F.col("__t_value"), "left")
         .join(earlier, F.col(f"b_{field}") == F.col("__t_evalue"), "left"))
    taken = F.col("__t_stored").isNotNull() | (F.col("__t_first") < F.col("seq"))
    return (j.withColumn(flag, F.coalesce(taken, F.lit(False)) & F.col(f"b_{field}").isNotNull())
            .drop("__t_value", "__t_stored", "__t_evalue", "__t_first"))


def check_unique_borrowers(changes: DataFrame, borrowers: DataFrame) -> DataFrame:
    """New borrowers whose document or e-mail is already taken."""
    e = _insert_rows(changes)
    e = e.withColumn("__fields_ok", F.col("b_parsed") & _field_reason().isNull())
    e = _taken(e, borrowers, "document", "__doc_taken")
    e = _taken(e, borrowers, "email", "__mail_taken")
    reason = (F.when(F.col("__doc_taken"), F.lit("document.duplicate"))
              .when(F.col("__mail_taken"), F.lit("email.duplicate")))
    return e.select("seq", "user_id", "record_id", reason.alias("reject_reason"))


def decide_borrower_inserts(changes: DataFrame, borrowers: DataFrame) -> DataFrame:
    e = _insert_rows(changes)
    e = e.withColumn("__field", _field_reason())
    e = e.withColumn("__fields_ok", F.col("b_parsed") & F.col("__field").isNull())
    e = _taken(e, borrowers, "document", "__doc_taken")
    e = _taken(e, borrowers, "email", "__mail_taken")
    stored_ids = (named_by(borrowers, e, {"client_id": "record_id"})
                  .select(F.col("client_id").alias("__sid")).distinct())
    first_id = e.groupBy(F.col("record_id").alias("__fid")).agg(F.min("seq").alias("__fid_seq"))
    e = (e.join(stored_ids, F.col("record_id") == F.col("__sid"), "left")
         .join(first_id, F.col("record_id") == F.col("__fid"), "left"))
    unknown = F.col("b_unknown_keys")
    rules = [
        (~F.col("b_parsed"), "body.malformed"),
        (F.size(unknown) > 0, "__unknown__"),
        (F.col("__field").isNotNull(), "__field__"),
        (F.col("__sid").isNotNull() | (F.col("__fid_seq") < F.col("seq")), "record_id.duplicate"),
        (F.col("__doc_taken"), "document.duplicate"),
        (F.col("__mail_taken"), "email.duplicate"),
    ]
    out = None
    for failed, reason in rules:
        cond = F.coalesce(failed, F.lit(False))
        value = (F.concat(F.element_at(unknown, 1), F.lit(".unknown")) if reason == "__unknown__"
                 else F.col("__field") if reason == "__field__" else F.lit(reason))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    e = e.withColumn("reject_reason", out.otherwise(F.lit(None).cast("string")))
    return e.select("seq", "user_id", "record_id", F.col("reject_reason").isNull().alias("accepted"),
                    "reject_reason", *[F.col(f"b_{k}").alias(k) for k in BORROWER_INSERT_KEYS])


def new_borrowers(decided: DataFrame, now) -> DataFrame:
    acc = decided.where(F.col("accepted"))
    return acc.select(
        F.col("record_id").alias("client_id"), "user_id", *BORROWER_INSERT_KEYS,
        F.lit("active").alias("status"), F.array().cast(T.ArrayType(ATTACHMENT)).alias("documents"),
        _ts(now).alias("created_at"), _ts(now).alias("updated_at"))


# --- deletes -------------------------------------------------------------------

def _delete_requests(changes: DataFrame, target: str) -> DataFrame:
    return dedupe_batch(changes).where((F.col("op") == "delete") & (F.col("target") == target))


def _first_per_record(df: DataFrame, eligible: Column) -> DataFrame:
    """Adds ``__first``: this is the earliest eligible request for its record."""
    first = (df.where(eligible)
             .groupBy(F.col("user_id").alias("__q_user"), F.col("record_id").alias("__q_rec"))
             .agg(F.min("seq").alias("__q_first")))
    j = df.join(first, (F.col("user_id") == F.col("__q_user")) & (F.col("record_id") == F.col("__q_rec")),
                "left")
    return j.withColumn("__first", F.coalesce(F.col("seq") == F.col("__q_first"), F.lit(False)))


def decide_borrower_deletes(changes: DataFrame, borrowers: DataFrame, loans: DataFrame,
                           guarded: bool) -> DataFrame:
    """Borrower deletions in seq order.  Guarded (per-month profile): refused
    while the borrower has loans (active ones reported first).  Cascading
    (single-book profile): the borrower goes with all its loans."""
    d = _delete_requests(changes, "borrower")
    d = semi_flag(d, borrowers, "record_id", "__found", "client_id")
    loan_counts = (named_by(loans, d, {"user_id": "user_id", "client_id": "record_id"})
                   .groupBy(F.col("user_id").alias("__c_user"), F.col("client_id").alias("__c_client"))
                   .agg(F.count(F.lit(1)).alias("__n_loans"),
                        F.count(F.when(F.col("status") == "active", 1)).alias("__n_active")))
    d = d.join(loan_counts, (F.col("user_id") == F.col("__c_user"))
               & (F.col("record_id") == F.col("__c_client")), "left")
    n_loans = F.coalesce(F.col("__n_loans"), F.lit(0))
    n_active = F.coalesce(F.col("__n_active"), F.lit(0))
    eligible = F.col("__found") & ((n_loans == 0) if guarded else F.lit(True))
    d = _first_per_record(d, eligible)
    rules = [(~F.col("__found") | (eligible & ~F.col("__first")), "record_id.not_found")]
    if guarded:
        rules += [(n_active > 0, "has_active_loans"), (n_loans > 0, "has_loans")]
    d = d.withColumn("reject_reason", first_failure(rules))
    ok = F.col("reject_reason").isNull()
    return d.select("seq", "user_id", "record_id", ok.alias("accepted"), "reject_reason",
                    F.when(ok, n_loans).otherwise(F.lit(0)).cast("long").alias("loans_deleted"))


def decide_keyed_deletes(changes: DataFrame, table: DataFrame, target: str, key: str,
                        refuse: list[tuple[Column, str]] | None = None) -> DataFrame:
    """Deletions of loans or ledger rows: the first request for an existing
    record that no ``refuse`` rule stops is accepted; later ones find nothing."""
    d = _delete_requests(changes, target)
    flags = [c.alias(f"__r{i}") for i, (c, _) in enumerate(refuse or [])]
    stored = named_by(table, d, {"user_id": "user_id", key: "record_id"})
    right = stored.select(F.col("user_id").alias("__k_user"), F.col(key).alias("__k_key"),
                          F.lit(True).alias("__found"), *flags)
    d = d.join(right, (F.col("user_id") == F.col("__k_user")) & (F.col("record_id") == F.col("__k_key")),
               "left").withColumn("__found", F.coalesce(F.col("__found"), F.lit(False)))
    refused = F.lit(False)
    for i in range(len(refuse or [])):
        refused = refused | F.coalesce(F.col(f"__r{i}"), F.lit(False))
    eligible = F.col("__found") & ~refused
    d = _first_per_record(d, eligible)
    rules = [(~F.col("__found") | (eligible & ~F.col("__first")), "record_id.not_found")]
    rules += [(F.coalesce(F.col(f"__r{i}"), F.lit(False)), reason)
              for i, (_, reason) in enumerate(refuse or [])]
    d = d.withColumn("reject_reason", first_failure(rules))
    return d.select("seq", "user_id", "record_id", F.col("reject_reason").isNull().alias("accepted"),
                    "reject_reason")


def accepted_keys(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("accepted")).select(F.col("user_id").alias("__d_user"),
                                                  F.col("record_id").alias("__d_key"))


def without(table: DataFrame, decided: DataFrame, key: str) -> DataFrame:
    """``table`` minus the rows named by accepted requests (an anti join)."""
    keys = accepted_keys(decided)
    return table.join(keys, (F.col("user_id") == F.col("__d_user")) & (F.col(key) == F.col("__d_key")),
                      "left_anti")


def count_linked(decided: DataFrame, table: DataFrame, link: str, out: str) -> DataFrame:
    """Adds ``out``: rows of ``table`` linked by ``link`` to each accepted request's record."""
    counts = (named_by(table, decided, {"user_id": "user_id", link: "record_id"})
              .groupBy(F.col("user_id").alias("__cl_user"), F.col(link).alias("__cl_key"))
              .agg(F.count(F.lit(1)).alias("__cl_n")))
    j = decided.join(counts, (F.col("user_id") == F.col("__cl_user"))
                    & (F.col("record_id") == F.col("__cl_key")), "left")
    return (j.withColumn(out, F.when(F.col("accepted"), F.coalesce(F.col("__cl_n"), F.lit(0)))
                         .otherwise(F.lit(0)).cast("long"))
            .drop("__cl_user", "__cl_key", "__cl_n"))


def unlink_clients(ledger: DataFrame, decided: DataFrame) -> DataFrame:
    """Ledger rows of deleted borrowers keep everything but their client link."""
    keys = accepted_keys(decided).withColumn("__unlink", F.lit(True))
    j = ledger.join(keys, tenant_link(ledger, "client_id", "__d_user", "__d_key"), "left")
    return (j.withColumn("client_id", F.when(F.col("__unlink").isNotNull(), F.lit(None).cast("long"))
                         .otherwise(F.col("client_id")))
            .select(*ledger.columns))


def drop_linked(table: DataFrame, decided: DataFrame, link: str) -> DataFrame:
    keys = accepted_keys(decided)
    return table.join(keys, tenant_link(table, link, "__d_user", "__d_key"), "left_anti")


# --- tenants ---------------------------------------------------------------------

def purged_tenants(tenants: DataFrame) -> DataFrame:
    return tenants.where(F.col("deleted_at").isNotNull()).select("user_id").distinct()


def purge_counts(tenants: DataFrame, borrowers: DataFrame, loans: DataFrame, ledger: DataFrame) -> DataFrame:
    gone = purged_tenants(tenants)

    def count(df: DataFrame, name: str) -> DataFrame:
        return (df.join(gone, "user_id", "left_semi").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias(name)))

    out = gone
    for df, name in ((borrowers, "borrowers_removed"), (loans, "loans_removed"), (ledger, "ledger_removed")):
        out = out.join(count(df, name), "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("borrowers_removed", "loans_removed", "ledger_removed")])


def without_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    return df.join(purged_tenants(tenants), "user_id", "left_anti")


def opening_balances(tenants: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """An opening deposit for every tenant whose ledger is empty."""
    empty = tenants.select("user_id").distinct().join(ledger.select("user_id").distinct(), "user_id", "left_anti")
    return empty.select("user_id", F.lit("income").alias("type"),
                        F.lit(OPENING_AMOUNT).cast(MONEY).alias("amount"),
                        F.lit(OPENING_TEXT).alias("description"), _date(as_of).alias("txn_date"),
                        F.lit(SYSTEM).alias("responsible"))


def opening_postings(openings: DataFrame, ledger: DataFrame, now) -> DataFrame:
    """One opening deposit per tenant, with the same id on every rerun.

    The id comes from a hash of the tenant.  It takes the next free issue where a ledger
    row holds it already or tenants have equal hashes.
    """
    first_id = posting_id("opening_balance", F.xxhash64(F.col("user_id")).bitwiseAND(F.lit(ISSUE_SIZE - 1)))
    alike = Window.partitionBy("__id").orderBy("user_id")
    rows = openings.withColumn("__id", first_id).withColumn("__nth", F.row_number().over(alike) - 1)
    low = POSTING_KINDS["opening_balance"] * KIND_SIZE
    used = (ledger.where(F.col("txn_id").between(low, low + KIND_SIZE - 1))
            .groupBy((F.lit(low) + F.col("txn_id").bitwiseAND(F.lit(ISSUE_SIZE - 1))).alias("__id"))
            .agg((F.max(F.shiftright(F.col("txn_id") - F.lit(low), 40)) + 1).alias("__used")))
    rows = rows.join(used, "__id", "left")
    return ledger_rows(rows, txn_id=F.col("__id") + (F.coalesce("__used", F.lit(0)) + F.col("__nth")) * F.lit(ISSUE_SIZE),
                       user_id=F.col("user_id"), type=F.col("type"), amount=F.col("amount"),
                       description=F.col("description"), txn_date=F.col("txn_date"),
                       responsible=F.col("responsible"), created_at=_ts(now), updated_at=_ts(now))
