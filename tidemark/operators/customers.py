"""Customer identity: duplicates, linked records and pseudonymised publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_email, normalize_phone
from tidemark.operators.components import connected_components


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by two or more customer ids, with the sorted ids."""
    keyed = (customers.select("id", normalize_email(F.col("email")).alias("email_norm"))
             .where(F.col("email_norm").isNotNull()))
    return (keyed.groupBy("email_norm")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("customers") >= 2)
            .select("email_norm", "ids", "customers"))


def mask_customers(customers: DataFrame, key: str) -> DataFrame:
    """Customers without personal data, with a keyed pseudonym of the normalised e-mail.

    The pseudonym is SHA-256 over a secret ``key`` and the e-mail, so equal
    e-mails give equal pseudonyms while the address cannot be recovered
    without the key.  Only the published columns are selected, so the others
    are never read.
    """
    if not key:
        raise ValueError("a secret key is required for pseudonyms")
    email = normalize_email(F.col("email"))
    pseudonym = F.when(email.isNotNull(), F.sha2(F.concat(F.lit(key), F.lit("\u0000"), email), 256))
    return customers.select("id", "organization_id", "city", "created_at", "updated_at",
                            F.year("date_of_birth").cast("int").alias("birth_year"),
                            pseudonym.alias("email_key"))


def identity_links(customers: DataFrame) -> DataFrame:
    """``(id, token)``: one row per customer and normalised e-mail or phone it holds."""
    email = normalize_email(F.col("email"))
    phone = normalize_phone(F.col("phone"))
    tokens = customers.select("id", F.array(
        F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
        F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone))).alias("_tokens"))
    return (tokens.select("id", F.explode("_tokens").alias("token"))
            .where(F.col("token").isNotNull()))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Connected groups of customers sharing an e-mail or a phone, labelled by the smallest id.

    Each customer is linked to the smallest id with the same e-mail or phone, so a
    token shared by very many customers gives one link each instead of all
    pairs; chains of any length are followed.
    """
    links = identity_links(customers)
    first = links.groupBy("token").agg(F.min("id").alias("b"))
    nodes = connected_components(links.join(first, "token").select(F.col("id").alias("a"), "b"))
    labels = (customers.select("id").join(nodes, F.col("id") == F.col("node"), "left")
              .select("id", F.coalesce("label", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", "cluster_id", "cluster_size")
