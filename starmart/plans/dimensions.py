"""Dimension builders: renamed, cleansed copies of the entity tables.

Every dimension has one row per source row: no filter, no de-duplication,
no reference checks. Dimensions hold current state only (no history) and
are published by replacing the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.casts import to_nullable_int
from starmart.functions.dates import to_timestamp_ntz
from starmart.functions.text import (
    ADDRESS_DROP,
    ALPHANUMERIC_DROP,
    LETTERS_DROP,
    clean_address,
    clean_alphanumeric,
    clean_letters,
)
from starmart.operators.joins import join_lookup
from starmart.operators.shapes import dimension
from starmart.plans.common import Tables, read_tables


def build_dim_users(t: Tables) -> DataFrame:
    return dimension(t["users"], {
        "user_id": "id", "username": "username", "email": "email",
        "name": clean_letters("name"), "address": clean_address("address"),
        "phone_number": "phone_number", "gender": "gender", "age": "age", "points": "points",
    })


def build_dim_doctors(t: Tables) -> DataFrame:
    return dimension(t["doctors"], {
        "doctor_id": "id", "username": "username", "email": "email",
        "name": clean_letters("name"), "address": clean_address("address"),
        "phone_number": "phone_number", "gender": "gender", "is_available": "is_available",
        "balance": "balance", "experience": "experience",
        "practice_location": clean_alphanumeric("practice_location"),
        "practice_city": clean_letters("practice_city"), "fee": "fee",
        "specialist": clean_letters("specialist"),
    })


def build_dim_articles(t: Tables) -> DataFrame:
    return dimension(t["articles"], {
        "article_id": "id", "doctor_id": "doctor_id", "title": "title",
        "content": "content", "date": "date",
    })


def build_dim_inspirational_stories(t: Tables) -> DataFrame:
    return dimension(t["stories"], {
        "story_id": "id", "doctor_id": "doctor_id", "title": "title",
        "content": "content", "date": "date",
    })


def build_dim_music(t: Tables) -> DataFrame:
    return dimension(t["musics"], {
        "music_id": "id", "doctor_id": "doctor_id",
        "title": clean_alphanumeric("title"), "singer": "singer",
    })


def build_dim_forum(t: Tables) -> DataFrame:
    return dimension(t["forums"], {
        "forum_id": "id", "doctor_id": "doctor_id", "name": "name",
        "description": "description", "created_at": "created_at", "updated_at": "updated_at",
    })


def build_dim_post(t: Tables) -> DataFrame:
    return dimension(t["posts"], {
        "post_id": "id", "user_id": "user_id", "forum_id": "forum_id", "content": "content",
        "created_at": "created_at", "updated_at": "updated_at",
    })


def build_dim_user_moods(t: Tables) -> DataFrame:
    """Each logged mood with its type's name; unmatched or null types give a null name."""
    moods = join_lookup(t["moods"], t["mood_types"], "mood_type_id", "id", ["name"],
                        prefix="type_")
    return dimension(moods, {
        "user_mood_id": "id", "user_id": "user_id", "moods_name": "type_name",
        "date": to_timestamp_ntz("date"),
    })


def build_dim_complaints(t: Tables) -> DataFrame:
    return dimension(t["complaints"], {
        "complaint_id": "id", "name": "name", "age": "age", "gender": "gender",
        "message": "message", "medical_history": "medical_history",
    })


def build_dim_consultations(t: Tables) -> DataFrame:
    return dimension(t["consultations"], {
        "consultation_id": "id", "complaint_id": to_nullable_int("complaint_id"),
        "payment_status": "payment_status", "is_accepted": "is_accepted",
        "is_active": "is_active", "consultation_status": "status",
        "start_date": "created_at", "finish_date": "updated_at",
    })


def build_dim_transactions(t: Tables) -> DataFrame:
    return dimension(t["transactions"], {
        "transaction_id": "id", "consultation_id": "consultation_id", "price": "price",
        "payment_type": "payment_type", "bank": "bank", "va_numbers": "payment_link",
        "transaction_time": "updated_at", "transaction_status": "status",
    })


def build_dim_ratings(t: Tables) -> DataFrame:
    return dimension(t["ratings"], {
        "rating_id": "id", "rating": "rate", "message": "message",
    })


# Dimension table name -> (builder, source tables it reads).
DIMENSIONS = {
    "dim_users": (build_dim_users, ("users",)),
    "dim_doctors": (build_dim_doctors, ("doctors",)),
    "dim_articles": (build_dim_articles, ("articles",)),
    "dim_inspirational_stories": (build_dim_inspirational_stories, ("stories",)),
    "dim_music": (build_dim_music, ("musics",)),
    "dim_forum": (build_dim_forum, ("forums",)),
    "dim_post": (build_dim_post, ("posts",)),
    "dim_user_moods": (build_dim_user_moods, ("moods", "mood_types")),
    "dim_complaints": (build_dim_complaints, ("complaints",)),
    "dim_consultations": (build_dim_consultations, ("consultations",)),
    "dim_transactions": (build_dim_transactions, ("transactions",)),
    "dim_ratings": (build_dim_ratings, ("ratings",)),
}


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_users built from the source tables under ``source_dir``."""
    return build_dim_users(read_tables(spark, source_dir, ["users"]))


def dim_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_doctors built from the source tables under ``source_dir``."""
    return build_dim_doctors(read_tables(spark, source_dir, ["doctors"]))


def dim_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_articles built from the source tables under ``source_dir``."""
    return build_dim_articles(read_tables(spark, source_dir, ["articles"]))


def dim_inspirational_stories(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_inspirational_stories built from the source tables under ``source_dir``."""
    return build_dim_inspirational_stories(read_tables(spark, source_dir, ["stories"]))


def dim_music(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_music built from the source tables under ``source_dir``."""
    return build_dim_music(read_tables(spark, source_dir, ["musics"]))


def dim_post(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_post built from the source tables under ``source_dir``."""
    return build_dim_post(read_tables(spark, source_dir, ["posts"]))


def dim_user_moods(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_user_moods built from the source tables under ``source_dir``."""
    return build_dim_user_moods(read_tables(spark, source_dir, ["moods", "mood_types"]))


def dim_consultations(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_consultations built from the source tables under ``source_dir``."""
    return build_dim_consultations(read_tables(spark, source_dir, ["consultations"]))


def dim_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_transactions built from the source tables under ``source_dir``."""
    return build_dim_transactions(read_tables(spark, source_dir, ["transactions"]))


def dim_forum(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_forum built from the source tables under ``source_dir``."""
    return build_dim_forum(read_tables(spark, source_dir, ["forums"]))


def dim_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_complaints built from the source tables under ``source_dir``."""
    return build_dim_complaints(read_tables(spark, source_dir, ["complaints"]))


def dim_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_ratings built from the source tables under ``source_dir``."""
    return build_dim_ratings(read_tables(spark, source_dir, ["ratings"]))


def _re(pattern: str) -> str:
    return pattern.replace("'", "''")


# Check SQL (DuckDB) for each dimension, over views named as the sources.
DIM_USERS_SQL = f"""
SELECT id AS user_id, username, email,
       regexp_replace(name, '{_re(LETTERS_DROP)}', '', 'g') AS name,
       regexp_replace(address, '{_re(ADDRESS_DROP)}', '', 'g') AS address,
       phone_number, gender, age, points
FROM users
"""

DIM_DOCTORS_SQL = f"""
SELECT id AS doctor_id, username, email,
       regexp_replace(name, '{_re(LETTERS_DROP)}', '', 'g') AS name,
       regexp_replace(address, '{_re(ADDRESS_DROP)}', '', 'g') AS address,
       phone_number, gender, is_available, balance, experience,
       regexp_replace(practice_location, '{_re(ALPHANUMERIC_DROP)}', '', 'g') AS practice_location,
       regexp_replace(practice_city, '{_re(LETTERS_DROP)}', '', 'g') AS practice_city,
       fee,
       regexp_replace(specialist, '{_re(LETTERS_DROP)}', '', 'g') AS specialist
FROM doctors
"""

DIM_ARTICLES_SQL = "SELECT id AS article_id, doctor_id, title, content, date FROM articles"

DIM_INSPIRATIONAL_STORIES_SQL = (
    "SELECT id AS story_id, doctor_id, title, content, date FROM stories"
)

DIM_MUSIC_SQL = f"""
SELECT id AS music_id, doctor_id,
       regexp_replace(title, '{_re(ALPHANUMERIC_DROP)}', '', 'g') AS title, singer
FROM musics
"""

DIM_FORUM_SQL = (
    "SELECT id AS forum_id, doctor_id, name, description, created_at, updated_at FROM forums"
)

DIM_COMPLAINTS_SQL = (
    "SELECT id AS complaint_id, name, age, gender, message, medical_history FROM complaints"
)

DIM_POST_SQL = (
    "SELECT id AS post_id, user_id, forum_id, content, created_at, updated_at FROM posts"
)

DIM_USER_MOODS_SQL = """
SELECT m.id AS user_mood_id, m.user_id, t.name AS moods_name,
       CAST(m.date AS TIMESTAMP) AS date
FROM moods m LEFT JOIN mood_types t ON m.mood_type_id = t.id
"""

DIM_CONSULTATIONS_SQL = """
SELECT id AS consultation_id, CAST(complaint_id AS BIGINT) AS complaint_id, payment_status,
       is_accepted, is_active, status AS consultation_status,
       created_at AS start_date, updated_at AS finish_date
FROM consultations
"""

DIM_TRANSACTIONS_SQL = """
SELECT id AS transaction_id, consultation_id, price, payment_type, bank,
       payment_link AS va_numbers, updated_at AS transaction_time, status AS transaction_status
FROM transactions
"""

DIM_RATINGS_SQL = "SELECT id AS rating_id, rate AS rating, message FROM ratings"
