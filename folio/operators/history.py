"""How books and readers change over time: attribute history, reading sessions, trends and editions.

A book or reader may hold a large share of all rows.  Each job therefore reduces what
belongs together within a stretch of time first, combined before the shuffle, and orders
only the few rows that are left of a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.parsing import utc_date
from folio.operators.clean import clean_books
from folio.operators.components import connected_components

DESCRIBED_BY = ("title", "isbn", "publication_year", "num_pages", "language_code", "description")


def _changes(states: DataFrame, *within: Column | str) -> DataFrame:
    """``states`` without rows whose ``state`` equals that of the row before, by ``valid_from``."""
    before = F.lag("state").over(Window.partitionBy(*within).orderBy("valid_from"))
    # A first row's predecessor is null, which equals no struct.
    return states.withColumn("_same", before.eqNullSafe(F.col("state"))).where(~F.col("_same")).drop("_same")


def book_history(raw: DataFrame) -> DataFrame:
    """Every state of a book's descriptive attributes with the period in which it held.

    ``raw`` are landed book records.  Of records with one fetch stamp the last landed
    counts; records without a stamp count only for books that have no other.  Neighbouring
    records that agree in all attributes are one row, and a state that returns is a new one.
    """
    versions = clean_books(raw).where(F.col("book_id").isNotNull())
    state, landing = F.struct(*DESCRIBED_BY), F.struct("landed_at", "source_file", "record_pos")
    stamped = versions.groupBy("book_id", F.col("ingestion_timestamp").alias("valid_from")).agg(F.max_by(state, landing).alias("state"))
    known = stamped.where(F.col("valid_from").isNotNull())
    unknown = stamped.where(F.col("valid_from").isNull()).join(
        versions.where(F.col("ingestion_timestamp").isNotNull()).select("book_id").distinct(), "book_id", "left_anti")
    # Folding each day first leaves few rows of a book that is fetched all the time.
    changes = _changes(_changes(known, "book_id", utc_date("valid_from")), "book_id").unionByName(unknown)
    until = F.lead("valid_from").over(Window.partitionBy("book_id").orderBy("valid_from"))
    return changes.withColumn("valid_to", until).select(
        "book_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "state.*")


def reader_sessions(reviews: DataFrame, gap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Sessions of every reader: a review more than ``gap`` after the reader's last one starts a new session.

    Reviews in one stretch of length ``gap`` always share a session, so they are summed up
    before anything is put in order.
    """
    stretch = F.floor(F.unix_micros("created_at") / F.lit(gap // dt.timedelta(microseconds=1)))
    parts = (reviews.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy("user_id", stretch.alias("_stretch"))
             .agg(F.min("created_at").alias("_from"), F.max("created_at").alias("_to"), F.count("*").alias("_n"),
                  F.sum("rating").alias("_stars"), F.count("rating").alias("_rated")))
    in_order = Window.partitionBy("user_id").orderBy("_stretch")
    starts = F.col("_from") - F.lag("_to").over(in_order) > F.lit(gap)
    numbered = parts.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_starts").over(in_order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("reviews"),
        F.try_divide(F.sum("_stars"), F.sum("_rated")).alias("avg_rating")).drop("_session")


def reader_retention(reviews: DataFrame) -> DataFrame:
    """Per month of first review, the readers who still reviewed each number of months later.

    Returns ``cohort_month, months_since, cohort_size, readers, share``; months in which
    none of a cohort's readers wrote have no row.
    """
    month = F.trunc(utc_date("created_at"), "month")
    # A reader has at most one entry for each month, whatever the number of reviews.
    active = (reviews.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("user_id").agg(F.collect_set(month).alias("_months")))
    first = F.array_min("_months")
    each = active.select(first.alias("cohort_month"), F.explode(F.transform("_months", lambda m: (
        (F.year(m) - F.year(first)) * 12 + F.month(m) - F.month(first)).cast("int"))).alias("months_since"))
    counts = each.groupBy("cohort_month", "months_since").agg(F.count("*").alias("readers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("readers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "readers", (F.col("readers") / F.col("cohort_size")).alias("share"))


def trending_books(reviews: DataFrame, k: int = 10) -> DataFrame:
    """For every month the ``k`` books whose reviews grew most over the calendar month before.

    Returns ``month, rank, book_id, reviews, previous, growth``.
    """
    month = F.trunc(utc_date("created_at"), "month")
    monthly = (reviews.where(F.col("book_id").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("book_id", month.alias("month")).agg(F.count("*").alias("n")))
    # Each count also stands in the next month, as the number to compare with.
    none = F.lit(0).cast("bigint")
    compared = monthly.select("book_id", F.explode(F.array(
        F.struct("month", F.col("n").alias("reviews"), none.alias("previous")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("reviews"), F.col("n").alias("previous")))).alias("_m"))
    growth = (compared.groupBy("book_id", "_m.month").agg(F.sum("_m.reviews").alias("reviews"), F.sum("_m.previous").alias("previous"))
              .withColumn("growth", F.col("reviews") - F.col("previous")).where("growth > 0"))
    order = Window.partitionBy("month").orderBy(F.desc("growth"), F.desc("reviews"), "book_id")
    return growth.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "month", "rank", "book_id", "reviews", "previous", "growth")


def title_key(title: Column | str) -> Column:
    """A title in lower case with single spaces; null if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def edition_groups(books: DataFrame) -> DataFrame:
    """Every book with the work it belongs to: ``book_id, work_id, editions, work_ratings``.

    Books of one title that share an author are one work, and so are chains of them.  All
    books of an author and title are linked to the smallest of their ids, not to each other.
    """
    titled = books.select("book_id", title_key("title").alias("_title"), F.explode("author_ids").alias("_author")).where(
        F.col("_title").isNotNull() & F.col("_author").isNotNull())
    first = titled.groupBy("_title", "_author").agg(F.min("book_id").alias("_first"))
    works = connected_components(titled.join(first, ["_title", "_author"]), "book_id", "_first")
    placed = books.select("book_id", "ratings_count").join(
        works.select(F.col("node").alias("book_id"), F.col("component").alias("_work")), "book_id", "left").select(
        "book_id", "ratings_count", F.coalesce("_work", "book_id").alias("work_id"))
    totals = placed.groupBy("work_id").agg(
        F.count("*").alias("editions"), F.coalesce(F.sum("ratings_count"), F.lit(0)).alias("work_ratings"))
    return placed.join(totals, "work_id").select("book_id", "work_id", "editions", "work_ratings")
