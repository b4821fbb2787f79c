"""Record linkage: classify records that share contact details as the same person or different household members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.ids import source_system, tax_digits
from kinmart.functions.text import normalize_name, jaccard, trigrams, blank_to_null
from kinmart.functions.times import birth_date
from kinmart.models.training import (
    feature_vector,
    is_holdout,
    with_predicted_probability,
)
from kinmart.operators.identity import latest_record_order
from kinmart.operators.rows import keep_first_per_key
from kinmart.operators.skew import lookup
from kinmart.sources.schemas import CUSTOMERS
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_table

CONTACT_COLUMNS = ("email", "telefone")
# An email or phone number shared by more ids than this is treated as a placeholder, not as evidence of identity.
MAX_IDS_PER_CONTACT = 50


def find_contact_pairs(
    customers: DataFrame, max_ids: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Return candidate pairs (``id_a``, ``id_b``) that share an email or phone number, with the smaller id first.

    Contacts are filtered by frequency before ``collect_list``, so placeholder values never build large arrays.
    """
    cleaned_df = customers.withColumns(
        {name: blank_to_null(F.col(name)) for name in CONTACT_COLUMNS}
    )
    contacts = cleaned_df.unpivot(
        "id", list(CONTACT_COLUMNS), "field", "value"
    ).dropna()
    shared_contacts = (
        contacts.groupBy("field", "value")
        .count()
        .where(F.col("count").between(2, max_ids))
    )
    by_contact = lookup(
        contacts, shared_contacts, ["field", "value"], "left_semi"
    ).groupBy("field", "value")
    id_groups = by_contact.agg(F.sort_array(F.collect_list("id")).alias("ids"))
    exploded_df = id_groups.select("ids", F.posexplode("ids").alias("at", "id_a"))
    return exploded_df.select(
        "id_a", F.explode(F.slice("ids", F.col("at") + 2, max_ids)).alias("id_b")
    ).distinct()


def _normalized_attributes() -> Column:
    """Build a struct of customer attributes, normalized so that formatting doesn't affect comparisons."""
    return F.struct(
        tax_digits(F.col("cpf")).alias("tax_id"),
        normalize_name(F.col("nome")).alias("name"),
        birth_date(F.col("nascimento")).alias("born"),
        F.upper(F.substring(blank_to_null(F.col("genero")), 1, 1)).alias("gender"),
        F.lower(F.trim(F.substring_index(blank_to_null(F.col("email")), "@", 1))).alias(
            "mailbox"
        ),
        blank_to_null(
            F.right(F.regexp_replace("telefone", "[^0-9]", ""), F.lit(8))
        ).alias("phone"),
        blank_to_null(F.regexp_replace("cep", "[^0-9]", "")).alias("postcode"),
        source_system(F.col("id")).alias("source"),
    )


def learn_record_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return the match probability for each pair of source ids that share an email or phone number.

    When both records have a usable tax id, the training ``label`` is whether the tax ids are equal.
    The tax id is not a feature, so pairs without one can be scored in the same way.
    """
    records = read_table(spark, source, CUSTOMERS).where(F.col("id").isNotNull())
    latest_records = keep_first_per_key(records, ["id"], latest_record_order())
    customers = materialize(
        latest_records.select(
            "id", *CONTACT_COLUMNS, _normalized_attributes().alias("person")
        )
    )
    pairs = find_contact_pairs(customers)
    for side in ("a", "b"):
        pairs = pairs.join(
            customers.select(
                F.col("id").alias(f"id_{side}"), F.col("person").alias(side)
            ),
            f"id_{side}",
        )
    a, b = F.col("a"), F.col("b")
    first_name_a, first_name_b = (
        F.substring_index(person["name"], " ", 1) for person in (a, b)
    )
    # Encode agreement and disagreement as separate features, since a null counts as neither.
    agreements = [
        a[name] == b[name]
        for name in ("name", "born", "gender", "mailbox", "phone", "postcode", "source")
    ]
    agreements.append(F.levenshtein(first_name_a, first_name_b, 1) >= 0)
    name_similarity = jaccard(trigrams(a["name"]), trigrams(b["name"]))
    features = feature_vector(
        name_similarity, *agreements, *(~agreement for agreement in agreements)
    )
    label = (a["tax_id"] == b["tax_id"]).alias("label")
    examples = pairs.select(
        "id_a", "id_b", label, is_holdout(F.col("id_a")).alias("held_out"), features
    )
    return with_predicted_probability(materialize(examples), F.col("label"), "p_match")
