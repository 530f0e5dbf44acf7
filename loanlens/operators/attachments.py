"""Borrower attachments: the ``documents`` array of each borrower.

Elements are listed with ``posexplode`` and rebuilt with higher-order array
functions, so every step runs per borrower row on the JVM and only the
(small) per-borrower change sets are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.text import file_size_text
from loanlens.operators.common import dedupe_batch, named_by
from loanlens.operators.funding import running_sum
from loanlens.operators.quality import semi_flag
from loanlens.sources.json_body import with_json_fields
from loanlens.sources.schemas import ATTACHMENT


def document_counts(borrowers: DataFrame) -> DataFrame:
    """Attachments per borrower (NULL or empty lists give 0) and whether there are any."""
    n = F.coalesce(F.size(F.col("documents")), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n).cast("int")
    return borrowers.select("client_id", n.alias("document_count"), (n > 0).alias("has_documents"))


def _elements(borrowers: DataFrame) -> DataFrame:
    return borrowers.select("client_id", "user_id",
                            F.posexplode(F.col("documents")).alias("position", "doc"))


def element_key(doc: F.Column) -> F.Column:
    """An attachment's key: its uuid, or its name when the uuid is NULL."""
    return F.coalesce(doc.getField("uuid"), doc.getField("name"))


def list_documents(borrowers: DataFrame) -> DataFrame:
    """One row per attachment with its 0-based position and usable key."""
    d = F.col("doc")
    return _elements(borrowers).select(
        "client_id", F.col("position").cast("int").alias("position"),
        element_key(d).alias("doc_key"), d.getField("name").alias("name"),
        d.getField("type").alias("type"), d.getField("cdn_url").alias("cdn_url"),
        d.getField("uploaded_at").alias("uploaded_at"))


def document_kind(mime: F.Column) -> F.Column:
    """First case-sensitive match on the MIME type; spreadsheets are tested
    before Word, so the .xlsx type is 'excel'."""
    def has(text: str) -> F.Column:
        return F.coalesce(mime.contains(text), F.lit(False))

    return (F.when(has("image"), "image").when(has("pdf"), "pdf")
            .when(has("excel") | has("spreadsheet"), "excel")
            .when(has("word") | has("document"), "word").otherwise("other"))


def classify_documents(borrowers: DataFrame) -> DataFrame:
    mime = F.col("doc").getField("type")
    previewable = F.coalesce(mime.startswith("image/") | mime.contains("pdf"), F.lit(False))
    return _elements(borrowers).select(
        "client_id", F.col("position").cast("int").alias("position"),
        document_kind(mime).alias("kind"), previewable.alias("previewable"))


def attachment_record(base_url: str) -> F.Column:
    """The attachment struct built from a raw upload row."""
    local = F.coalesce(F.col("is_local"), F.lit(False))
    url = F.when(local, F.concat(F.lit("local://"), F.col("uuid"))).otherwise(
        F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("uuid"), F.lit("/")))
    return F.struct(
        F.col("uuid").alias("uuid"),
        F.coalesce(F.col("name"), F.lit("Documento")).alias("name"),
        file_size_text("size_bytes").alias("size"),
        F.coalesce(F.col("mime_type"), F.lit("Arquivo")).alias("type"),
        url.alias("cdn_url"),
        F.col("uploaded_at").alias("uploaded_at"),
        local.alias("is_local"),
    ).cast(ATTACHMENT)


def describe_uploads(uploads: DataFrame, base_url: str) -> DataFrame:
    """Attachment records from raw uploads: sizes in powers of 1024, storage URLs."""
    rec = uploads.select("seq", "client_id", attachment_record(base_url).alias("r"))
    return rec.select("seq", "client_id", *[F.col("r").getField(f).alias(f)
                                           for f in ATTACHMENT.fieldNames()])


def decide_uploads(uploads: DataFrame, borrowers: DataFrame, base_url: str) -> DataFrame:
    """Each upload in seq order: rejected when it names no borrower of its tenant
    or a uuid the borrower already holds (stored or appended by an earlier
    upload); accepted ones get their 0-based place in the resulting list.

    Adds ``record`` (the attachment struct) for the apply step.
    """
    ups = dedupe_batch(uploads)
    borrowers = named_by(borrowers.select("user_id", "client_id", "documents"), ups,
                         {"user_id": "user_id", "client_id": "client_id"})
    ups = semi_flag(ups, borrowers, "client_id", "__found", whole=True)
    stored = (borrowers.select("user_id", "client_id", F.explode(F.col("documents")).alias("d"))
              .select(F.col("user_id").alias("__s_user"), F.col("client_id").alias("__s_client"),
                      F.col("d").getField("uuid").alias("__s_uuid"))
              .where(F.col("__s_uuid").isNotNull()).distinct()
              .withColumn("__held", F.lit(True)))
    held = ups.join(stored, (F.col("user_id") == F.col("__s_user"))
                    & (F.col("client_id") == F.col("__s_client"))
                    & (F.col("uuid") == F.col("__s_uuid")), "left")
    candidate = F.col("__found") & F.col("__held").isNull()
    # The first upload of a new uuid per borrower wins: a grouped minimum, so
    # a borrower with a large share of the batch is folded on the map side.
    firsts = (held.where(candidate)
              .groupBy(F.col("user_id").alias("__f_user"), F.col("client_id").alias("__f_client"),
                       F.col("uuid").alias("__f_uuid"))
              .agg(F.min("seq").alias("__first")))
    ranked = held.join(firsts, (F.col("user_id") == F.col("__f_user"))
                       & (F.col("client_id") == F.col("__f_client"))
                       & (F.col("uuid") == F.col("__f_uuid")), "left")
    reason = (F.when(~F.col("__found"), F.lit("client_id.not_found"))
              .when(F.col("__held").isNotNull() | (F.col("seq") > F.col("__first")), F.lit("uuid.duplicate")))
    decided = ranked.withColumn("reject_reason", reason).withColumn(
        "accepted", F.col("reject_reason").isNull())
    sizes = borrowers.select(F.col("user_id").alias("__z_user"), F.col("client_id").alias("__z_client"),
                             F.coalesce(F.size("documents"), F.lit(0)).alias("__stored_n"))
    with_size = decided.join(sizes, (F.col("user_id") == F.col("__z_user"))
                             & (F.col("client_id") == F.col("__z_client")), "left")
    # Place in the list: stored elements plus accepted uploads so far, counted
    # with the bucketed running sum, so no task holds a whole borrower's batch.
    counted = running_sum(with_size.withColumn("__one", F.col("accepted").cast("long")),
                          ["user_id", "client_id"], "seq", "__one", "__nth", out_type="long")
    pos = F.when(F.col("accepted"),
                 (F.greatest(F.col("__stored_n"), F.lit(0)) + F.col("__nth") - 1).cast("int"))
    return counted.select("seq", "user_id", "client_id", "accepted", "reject_reason",
                          pos.alias("position"), attachment_record(base_url).alias("record"))


def apply_uploads(borrowers: DataFrame, decided: DataFrame, now) -> DataFrame:
    """Borrowers with accepted attachments appended in seq order; changed rows
    get ``updated_at = now``.  Stored elements and their times are kept."""
    added = (decided.where(F.col("accepted"))
             .groupBy(F.col("user_id").alias("__a_user"), F.col("client_id").alias("__a_client"))
             .agg(F.array_sort(F.collect_list(F.struct("position", "record"))).alias("__new")))
    joined = borrowers.join(added, (F.col("user_id") == F.col("__a_user"))
                            & (F.col("client_id") == F.col("__a_client")), "left")
    appended = F.concat(F.coalesce(F.col("documents"), F.array().cast(T.ArrayType(ATTACHMENT))),
                        F.transform(F.col("__new"), lambda x: x.getField("record")))
    changed = F.col("__new").isNotNull()
    return (joined.withColumn("documents", F.when(changed, appended).otherwise(F.col("documents")))
            .withColumn("updated_at", F.when(changed, F.lit(now).cast("timestamp"))
                        .otherwise(F.col("updated_at")))
            .drop("__a_user", "__a_client", "__new"))


def decide_removals(changes: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Attachment removal requests with the stored positions each one removes.

    Returns one row per request: ``seq``, ``user_id``, ``client_id``,
    ``removed_positions`` (array) and ``reject_reason`` when it removes nothing.
    Positions refer to the list as stored before the batch; a uuid removes
    every element whose key equals it.
    """
    reqs = (dedupe_batch(changes)
            .where((F.col("op") == "delete") & (F.col("target") == "attachment"))
            .withColumnRenamed("record_id", "client_id"))
    parsed = with_json_fields(reqs, ("uuid", "position"))
    parsed = parsed.withColumn("__pos", F.col("position").try_cast("int")).withColumn(
        "__key", F.col("uuid"))
    borrowers = named_by(borrowers, reqs, {"user_id": "user_id", "client_id": "client_id"})
    found = semi_flag(parsed, borrowers, "client_id", "__found", whole=True)
    elements = (_elements(borrowers)
                .select(F.col("user_id").alias("__e_user"), F.col("client_id").alias("__e_client"),
                        F.col("position").alias("__e_pos"), element_key(F.col("doc")).alias("__e_key")))
    # Two exact matches, by stored position and by key, each an equi-join:
    # no request is paired with every element of its borrower.
    same_owner = ((F.col("user_id") == F.col("__e_user")) & (F.col("client_id") == F.col("__e_client")))
    by_pos = (found.join(elements, same_owner & (F.col("__pos") == F.col("__e_pos")), "inner")
              .select("seq", "__e_pos"))
    by_key = (found.join(elements, same_owner & (F.col("__key") == F.col("__e_key")), "inner")
              .select("seq", "__e_pos"))
    hits = (by_pos.unionByName(by_key)
            .groupBy(F.col("seq").alias("__h_seq"))
            .agg(F.array_sort(F.collect_set("__e_pos")).alias("removed_positions")))
    per_req = (found.join(hits, F.col("seq") == F.col("__h_seq"), "left")
               .withColumn("removed_positions", F.coalesce(F.col("removed_positions"),
                                                           F.array().cast("array<int>"))))
    reason = (F.when(~F.col("parsed"), F.lit("body.malformed"))
              .when(~F.col("__found"), F.lit("client_id.not_found"))
              .when(F.size("removed_positions") == 0, F.lit("element.not_found")))
    return per_req.select("seq", "user_id", "client_id", "removed_positions",
                          reason.alias("reject_reason"))


def removal_summary(decided: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per borrower with removed elements: the new list, how many were removed
    and the keys of the kept elements in stored order."""
    removed = (decided.where(F.col("reject_reason").isNull())
               .select("user_id", "client_id", F.explode("removed_positions").alias("p"))
               .groupBy(F.col("user_id").alias("__r_user"), F.col("client_id").alias("__r_client"))
               .agg(F.collect_set("p").alias("__gone")))
    joined = borrowers.join(removed, (F.col("user_id") == F.col("__r_user"))
                            & (F.col("client_id") == F.col("__r_client")), "inner")
    kept = F.filter(F.col("documents"), lambda x, i: ~F.array_contains(F.col("__gone"), i))
    return joined.select(
        "client_id", "user_id", kept.alias("documents"),
        F.size("__gone").cast("int").alias("removed"),
        F.transform(kept, lambda x: element_key(x)).alias("remaining_keys"))


def apply_removals(borrowers: DataFrame, summary: DataFrame, now) -> DataFrame:
    right = summary.select(F.col("user_id").alias("__m_user"), F.col("client_id").alias("__m_client"),
                           F.col("documents").alias("__kept"))
    joined = borrowers.join(right, (F.col("user_id") == F.col("__m_user"))
                            & (F.col("client_id") == F.col("__m_client")), "left")
    changed = F.col("__m_client").isNotNull()
    return (joined.withColumn("documents", F.when(changed, F.col("__kept")).otherwise(F.col("documents")))
            .withColumn("updated_at", F.when(changed, F.lit(now).cast("timestamp"))
                        .otherwise(F.col("updated_at")))
            .drop("__m_user", "__m_client", "__kept"))
