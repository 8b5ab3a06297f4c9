"""Forum threads and comments: daily-thread selection, listings, text and labels.

Comments arrive as crawled versions (a comment can be fetched again later with
a new score), exact repeats and unexpanded "more" stubs (NULL body). One daily
thread can hold a large share of all comments, so per-thread work uses either
partial aggregation or the balanced numbering of ``number_rows``; the 300-comment
cap is a partial top-n that forwards at most 300 rows per thread from each task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import lower_each, utc_date_of_epoch
from marketlens.operators.ranking import number_rows, top_n_per_group

# English month names as they appear in daily thread titles.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
DAILY_PREFIX = "Daily Discussion Thread for "
DAILY_YEARS = ("2023", "2024")
DAILY_TITLE = (
    "^" + DAILY_PREFIX + "(" + "|".join(MONTHS) + ") ([0-9]{1,2}), (" + "|".join(DAILY_YEARS) + r")\z"
)

COMMENT_CAP = 300
CHUNK_CHARS = 512


def daily_title_parts(title: Column) -> tuple[Column, Column]:
    """(exact daily-title form, the date it names or NULL when impossible)."""
    form = title.rlike(DAILY_TITLE)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(title, DAILY_TITLE, 1))
    day = F.regexp_extract(title, DAILY_TITLE, 2)
    year = F.regexp_extract(title, DAILY_TITLE, 3)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return form, F.when(form, F.try_to_date(iso, "yyyy-MM-dd"))


def select_daily_threads(threads: DataFrame) -> DataFrame:
    """Each forum's daily discussion thread per exact title, dated by creation.

    Qualifying titles name a real date in the exact form; per forum and title
    the earliest created thread wins (ties: smallest id), so reposts lose.
    base_dt is the UTC date of creation, which may differ from title_date.
    """
    form, title_date = daily_title_parts(F.col("title"))
    qualified = threads.select("forum", "title", "thread_id", "created_utc", title_date.alias("title_date")).filter(
        F.col("title_date").isNotNull()
    )
    first = F.min(F.struct("created_utc", "thread_id", "title_date")).alias("_f")
    return qualified.groupBy("forum", "title").agg(first).select(
        "forum",
        "title",
        F.col("_f.thread_id").alias("thread_id"),
        F.col("_f.title_date").alias("title_date"),
        utc_date_of_epoch(F.col("_f.created_utc")).alias("base_dt"),
        F.col("_f.created_utc").alias("created_utc"),
    )


def audit_daily_titles(threads: DataFrame, selected: DataFrame) -> DataFrame:
    """Threads whose titles look daily but were not selected, with the reason."""
    form, title_date = daily_title_parts(F.col("title"))
    candidates = threads.filter(F.lower("title").startswith(DAILY_PREFIX.lower())).join(
        selected.select("thread_id"), on="thread_id", how="left_anti"
    )
    reason = (
        F.when(form & title_date.isNull(), F.lit("impossible_date"))
        .when(form & title_date.isNotNull(), F.lit("repost"))
        .otherwise(F.lit("malformed"))
    )
    return candidates.select("thread_id", "forum", "title", reason.alias("reason"))


VERSION_COLUMNS = ("comment_id", "thread_id", "parent_id", "position", "author", "body", "score", "created_utc", "fetched_at")


def latest_versions(comments: DataFrame, columns: Sequence[str] = VERSION_COLUMNS, over_all: Sequence[Column] = ()) -> DataFrame:
    """One row per comment_id: the latest fetch, ties to the highest score, then the
    smallest body with NULL first. Exact repeats collapse into one version. ``over_all``
    adds aggregates over all versions of the comment."""
    rank = F.struct(
        (-F.unix_micros("fetched_at")).alias("_f"),
        (-F.col("score").cast("bigint")).alias("_s"),
        F.col("body").alias("_b"),
    )
    keep = [c for c in columns if c != "comment_id"]
    versions = comments.groupBy("comment_id").agg(F.min_by(F.struct(*keep), rank).alias("_v"), *over_all)
    others = [c for c in versions.columns if c not in ("comment_id", "_v")]
    return versions.select("comment_id", *[F.col(f"_v.{c}").alias(c) for c in keep], *others)


def _thread_versions(comments: DataFrame, selected: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    wanted = comments.join(selected.select("thread_id"), on="thread_id", how="left_semi")
    return latest_versions(wanted, ("comment_id", "thread_id", "position", "body", *extra))


def listed_comments(comments: DataFrame, selected: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Latest non-stub version of every comment of the selected threads, without ranks."""
    return _thread_versions(comments, selected, extra).filter(F.col("body").isNotNull())


def listing_order() -> list[Column]:
    """Listing order of a thread: position, then comment id."""
    return [F.col("position").asc(), F.col("comment_id").asc()]


def comment_listing(comments: DataFrame, selected: DataFrame) -> DataFrame:
    """Latest non-stub version of every comment of the selected threads, ranked 1.. per thread."""
    kept = listed_comments(comments, selected)
    ranked = number_rows(kept, listing_order(), partition_by=["thread_id"], name="listing_rank")
    return ranked.select("comment_id", "thread_id", "position", F.col("listing_rank").cast("int").alias("listing_rank"), "body")


def capped_listing(comments: DataFrame, selected: DataFrame, cap: int = COMMENT_CAP, extra: Sequence[str] = ()) -> DataFrame:
    """The first ``cap`` comments of each selected thread in listing order (stubs excluded).

    ``extra`` carries further columns of the kept version (e.g. created_utc).
    """
    kept = listed_comments(comments, selected, extra)
    top = top_n_per_group(kept, ["thread_id"], listing_order(), cap, name="listing_rank")
    return top.select(
        "comment_id", "thread_id", "position", F.col("listing_rank").cast("int").alias("listing_rank"), "body", *extra
    )


def unseen_comments(listed: DataFrame, written: DataFrame, order: Sequence[Column], cap: int = COMMENT_CAP) -> DataFrame:
    """Comments that a dataset lacks: each thread's first ones in ``order``, until it has ``cap``.

    ``written`` holds the dataset's comment_id and thread_id; what a thread already has
    there counts towards its cap.
    """
    fresh = listed.join(written.select("comment_id"), on="comment_id", how="left_anti")
    first = top_n_per_group(fresh, ["thread_id"], order, cap, name="_place")
    held = written.groupBy("thread_id").agg(F.count(F.lit(1)).alias("_held"))
    fits = F.col("_place") + F.coalesce("_held", F.lit(0)) <= cap
    return first.join(held, on="thread_id", how="left").filter(fits).select(*listed.columns)


def clean_text(body: Column) -> Column:
    """Line feeds, carriage returns and pipes become one space each; commas are deleted."""
    return F.translate(body, "\n\r|,", "   ")


def clean_comments(capped: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned text (original case, for scoring) and its lower-cased stored copy.

    ``keep`` carries further columns of the capped listing (e.g. listing_rank).
    """
    c = clean_text(F.col("body"))
    return capped.select("comment_id", "thread_id", *keep, c.alias("clean_text"), lower_each(c).alias("comment_content"))


def chunk_array(text: Column, size: int = CHUNK_CHARS) -> Column:
    """Consecutive pieces of ``size`` code points; the last holds the rest; empty text gives none."""
    n = F.length(text)
    count = F.ceil(n / F.lit(size)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(text, i * size + 1, size))
    return F.when(n > 0, pieces).otherwise(F.array().cast("array<string>"))


def chunk_comments(cleaned: DataFrame, size: int = CHUNK_CHARS) -> DataFrame:
    """One row per piece: comment_id, chunk_no from 0, chunk_text and chunk_chars."""
    return cleaned.select("comment_id", F.posexplode(chunk_array(F.col("clean_text"), size)).alias("chunk_no", "chunk_text")).select(
        "comment_id", F.col("chunk_no").cast("int").alias("chunk_no"), "chunk_text", F.length("chunk_text").alias("chunk_chars")
    )


# Word lists of the built-in lexicon scorer, a stand-in for a trained classifier.
POSITIVE_WORDS = ("buy", "calls", "moon", "rocket", "bull", "green", "up", "gain", "long", "tendies")
NEGATIVE_WORDS = ("sell", "puts", "dump", "bear", "red", "down", "loss", "short", "bagholder", "wrecked")

# Characters Python's str.split() treats as white space.
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` names it.

    Spark copies an expression to every place that names it when it moves filters
    below projections; a lambda's argument stays one.
    """
    return F.transform(F.array(value), use)[0]


def lexicon_score(text: Column) -> Column:
    """Positive-class score of a piece of text: (p + 1) / (p + q + 2), where p and q
    count lower-cased white-space tokens found in the positive and negative lists."""
    number = lambda tokens, words: F.size(F.filter(tokens, lambda t: t.isin(list(words))))
    ratio = lambda pos, neg: (pos + 1).cast("double") / (pos + neg + 2).cast("double")
    # Few tokens are in either list, so only those are told apart.
    listed = F.filter(F.split(F.lower(text), WHITESPACE), lambda t: t.isin([*POSITIVE_WORDS, *NEGATIVE_WORDS]))
    return computed_once(listed, lambda found: ratio(number(found, POSITIVE_WORDS), number(found, NEGATIVE_WORDS)))


def vote_labels(
    cleaned: DataFrame, mode: str = "mean", scorer=lexicon_score, size: int = CHUNK_CHARS, keep: Sequence[str] = ()
) -> DataFrame:
    """One label per comment from its chunk scores, computed inside each row.

    mode 'mean': positive when the mean chunk score is at least 0.5.
    mode 'half_sum': positive when the sum of chunk scores halved is at least 0.5.
    Comments without chunks (empty text) get NULL score and label. Chunking,
    scoring and voting stay in projections, so no shuffle is needed; ``keep``
    carries further columns through.
    """
    if mode == "mean":
        value, name = lambda n, total: total / n, "mean_score"
    elif mode == "half_sum":
        value, name = lambda n, total: total / 2, "half_sum"
    else:
        raise ValueError(f"unknown vote mode {mode!r}")

    def vote(scores: Column) -> Column:
        total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(F.size(scores).alias("n"), F.when(F.size(scores) > 0, value(F.size(scores), total)).alias("value"))

    scores = computed_once(F.col("clean_text"), lambda text: F.transform(chunk_array(text, size), scorer))
    voted = cleaned.select("comment_id", *keep, computed_once(scores, vote).alias("_vote"))
    valued = voted.select("comment_id", *keep, F.col("_vote.n").alias("_n"), F.col("_vote.value").alias(name))
    v = F.col(name)
    label = F.when(v >= 0.5, F.lit("positive")).when(v.isNotNull(), F.lit("negative"))
    return valued.select("comment_id", F.col("_n").cast("int").alias("n_chunks"), v, label.alias("label"), *keep)


def vote_from_chunk_scores(scored: DataFrame, cleaned: DataFrame, mode: str = "mean") -> DataFrame:
    """Vote labels from exploded chunk scores (e.g. from a model), per comment.

    Comments with no scored chunks keep a row with NULL score and label.
    """
    agg = scored.groupBy("comment_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_t"))
    joined = cleaned.select("comment_id").join(agg, on="comment_id", how="left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    if mode == "mean":
        value, name = F.col("_t") / F.col("_n"), "mean_score"
    else:
        value, name = F.col("_t") / 2, "half_sum"
    value = F.when(n > 0, value)
    label = F.when(value >= 0.5, F.lit("positive")).when(value.isNotNull(), F.lit("negative"))
    return joined.select("comment_id", n.cast("int").alias("n_chunks"), value.alias(name), label.alias("label"))


def collection_rows(cleaned: DataFrame, selected: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Collected comments with their thread's forum, creation date and year batch.

    ``cleaned`` must carry listing_rank (``clean_comments(capped, keep=["listing_rank"])``).
    """
    threads = selected.select("thread_id", "forum", "base_dt")
    return (
        cleaned.join(threads, on="thread_id", how="inner")
        .select(
            "comment_id",
            "forum",
            "thread_id",
            "base_dt",
            "listing_rank",
            "comment_content",
            F.year("base_dt").alias("batch_year"),
            *extra,
        )
    )


def thread_activity(comments: DataFrame, selected: DataFrame) -> DataFrame:
    """Per selected thread: distinct comments, stubs, authors and comment time range.

    Each comment's versions are folded once, into its latest version and the range of
    its times, so the comments are read once.
    """
    rows = comments.join(selected.select("thread_id"), on="thread_id", how="left_semi")
    times = [F.min("created_utc").alias("_first"), F.max("created_utc").alias("_last")]
    latest = latest_versions(rows, ("comment_id", "thread_id", "author", "body"), times)
    counts = latest.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("body").isNull()).alias("stubs"),
        F.count_distinct("author").alias("authors"),
        F.min("_first").alias("first_comment_utc"),
        F.max("_last").alias("last_comment_utc"),
    )
    none = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("comments", "stubs", "authors")]
    joined = selected.select("thread_id", "forum", "base_dt").join(counts, on="thread_id", how="left")
    return joined.select("thread_id", "forum", "base_dt", *none, "first_comment_utc", "last_comment_utc")


def company_mentions(comments: DataFrame, symbols: DataFrame) -> DataFrame:
    """Comments that name a company by its cashtag, one row per comment and company.

    ``comments`` has comment_id, created_utc and body; ``symbols`` lists company_name by
    symbol, many to many. A cashtag is a dollar sign and the ASCII letters behind it, in
    any case. Returns company_name, comment_id, base_dt (UTC date) and the voted label of
    the whole comment. Comments without a cashtag are dropped before anything is scored.
    """
    listings = company_listings(symbols)
    return listing_mentions(comments, listings).join(listings, "symbols").select("company_name", "comment_id", "base_dt", "label")


def company_listings(symbols: DataFrame) -> DataFrame:
    """Each company_name with all its ``symbols``, sorted and in upper case."""
    return symbols.groupBy("company_name").agg(F.array_sort(F.collect_set(F.upper("symbol"))).alias("symbols"))


def listing_mentions(comments: DataFrame, listings: DataFrame) -> DataFrame:
    """Like ``company_mentions``, but one row per comment and list of ``symbols``.

    Companies with the same symbols share their mentions, so the rows do not grow with
    the number of companies behind a symbol.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("body", F.lit(r"\$([A-Za-z]+)"), F.lit(1)), lambda t: F.upper(t)))
    tagged = comments.select("comment_id", utc_date_of_epoch("created_utc").alias("base_dt"), "body", tags.alias("_tags")).filter(F.size("_tags") > 0)
    cleaned = tagged.select("comment_id", "base_dt", "_tags", clean_text(F.col("body")).alias("clean_text"))
    voted = vote_labels(cleaned, keep=["base_dt", "_tags"])
    lists = listings.select("symbols").distinct().select("symbols", F.explode("symbols").alias("_tag"))
    named = voted.select("comment_id", "base_dt", "label", F.explode("_tags").alias("_tag")).join(lists, "_tag")
    return named.select("symbols", "comment_id", "base_dt", "label").distinct()


def market_calls(comments: DataFrame) -> DataFrame:
    """Comments whose mood calls a rise (1) or a fall (-1): author, base_dt (UTC date) and call.

    A voted score of exactly one half, and a comment without text, calls nothing.
    """
    cleaned = comments.select("comment_id", "author", utc_date_of_epoch("created_utc").alias("base_dt"), clean_text(F.col("body")).alias("clean_text"))
    mood = F.round("mean_score", 9)
    calls = vote_labels(cleaned, keep=["author", "base_dt"]).select("author", "base_dt", F.signum(mood - 0.5).cast("int").alias("call"))
    return calls.filter(F.col("call") != 0)


def weekly_words(comments: DataFrame, top: int = 20) -> DataFrame:
    """Each Monday-started week's words whose share of comments rose most on the week before.

    ``comments`` has created_utc and body. A word is a run of letters in lower case and
    counts once per comment. The rise is measured as the two-proportion z score; words
    that did not rise, and weeks after one without comments, give no rows.
    """
    week = F.trunc(utc_date_of_epoch("created_utc"), "week").alias("week_start")
    # Exploded where they are found: for a column of words Spark infers a filter that finds them again.
    words = comments.select(week, F.explode(F.array_distinct(F.regexp_extract_all(lower_each("body"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    counts = words.groupBy("week_start", "word").agg(F.count(F.lit(1)).alias("comments"))
    sizes = comments.groupBy(week).agg(F.count(F.lit(1)).alias("_n"))
    # A word has one row per week, and there is one size per week, so both windows are bounded by the calendar.
    before = lambda column, *keys: F.sum(column).over(Window.partitionBy(*keys).orderBy(F.unix_date("week_start")).rangeBetween(-7, -7))
    weeks = sizes.select("week_start", "_n", before("_n").alias("_m")).filter(F.col("_m").isNotNull())
    rows = counts.withColumn("previous_comments", F.coalesce(before("comments", "word"), F.lit(0))).join(F.broadcast(weeks), "week_start")
    a, b, n, m = (F.col(c).cast("double") for c in ("comments", "previous_comments", "_n", "_m"))
    share = (a + b) / (n + m)
    score = F.when(share < 1, F.round((a / n - b / m) / F.sqrt(share * (1 - share) * (1 / n + 1 / m)), 6))
    rising = rows.select("week_start", "word", "comments", "previous_comments", score.alias("score")).filter(F.col("score") > 0)
    ranked = top_n_per_group(rising, ["week_start"], [F.col("score").desc(), F.col("word").asc()], top, name="word_rank")
    return ranked.select("week_start", "word_rank", "word", "comments", "previous_comments", "score")


def orphan_comments(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """Comment rows whose thread is missing, summarised per missing thread."""
    orphans = comments.join(threads.select("thread_id"), on="thread_id", how="left_anti")
    return orphans.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("comment_id").alias("comments"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def approx_commenters(comments: DataFrame, threads: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null authors per forum and UTC day of comment creation.

    Authors are first folded into HyperLogLog sketches per thread and day on the
    map side, so a huge thread ships a few kilobytes instead of its rows; the
    sketches are then joined to threads and merged per forum and day.
    """
    day = utc_date_of_epoch("created_utc").alias("comment_day")
    # Sketches pass over empty texts, but an empty name is an author too.
    author = F.concat(F.lit("@"), F.col("author"))
    sketches = comments.groupBy("thread_id", day).agg(F.hll_sketch_agg(author, lg_k).alias("_s"))
    joined = sketches.join(threads.select("thread_id", "forum"), on="thread_id", how="inner")
    return joined.groupBy("forum", "comment_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("double").alias("commenters_est")
    )
