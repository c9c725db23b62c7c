"""Groups of leads linked by a shared identity value.

All leads with one valid phone are one person, so only emails can link
further: an email joins the phones that it was given with. The people are
the connected components of these phones, and most phones need no link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.contacts import clean_email, valid_phone
from leadflow.operators.components import connected_components, written
from leadflow.operators.people import leads_with_person


def identity_clusters(leads: DataFrame) -> DataFrame:
    """Per lead the smallest lead id of its group and the group's size."""
    phone, email = F.when(valid_phone(F.col("phone")), F.col("phone_e164")), clean_email(F.col("email"))
    people = leads_with_person(leads.where(F.col("lead_id").isNotNull())).select("lead_id", phone.alias("phone"), email.alias("email"))
    # An email stands for the smallest phone that it was given with.
    phone_of = people.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("phone").alias("email_phone"))
    known = written(people.join(phone_of, "email", "left").select(
        "lead_id", "phone", "email_phone", F.coalesce(
            F.concat(F.lit("p:"), F.coalesce("phone", "email_phone")), F.concat(F.lit("e:"), "email"),
            F.concat(F.lit("lead:"), "lead_id")).alias("key")), "identities")
    same = connected_components(known, "phone", "email_phone").select(F.concat(F.lit("p:"), "node").alias("key"), "component")
    labels = known.join(same, "key", "left").select(
        "lead_id", F.coalesce(F.concat(F.lit("p:"), "component"), "key").alias("component"))
    sizes = labels.groupBy("component").agg(F.min("lead_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select("lead_id", "cluster_id", "cluster_size")
