"""Customer-level aggregates and relationship graphs. All reports take typed events as input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    split,
    when,
)

from tidevault.analytics.portfolio import ACTIVE
from tidevault.functions.money import cents
from tidevault.functions.text import clean_email, clean_phone
from tidevault.operators.frames import materialize, union_all
from tidevault.operators.graph import connected_components, nearest_sources
from tidevault.operators.joins import lookup_join
from tidevault.vault.history import get_latest_events

_SUM_COLUMNS = (
    "policy_count",
    "active_policies",
    "premium_cents",
    "claim_count",
    "fraud_claims",
    "claim_cents",
    "booking_count",
)
_MAX_COLUMNS = ("last_transaction", "max_risk_score")
# Path length of one hop between two customers.
_EDGES_PER_HOP = 2


def build_overview(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    bookings: DataFrame,
    risks: DataFrame,
) -> DataFrame:
    """Return one row per customer, aggregating their current policies and related facts.

    The facts are unioned and aggregated per policy instead of joined, which avoids join fan-out.
    """
    one = lit(1)
    facts = [
        get_latest_events(policies, "policy_id").select(
            "policy_id",
            "customer_id",
            one.alias("policy_count"),
            (col("status") == ACTIVE).cast("int").alias("active_policies"),
            cents("premium_amount").alias("premium_cents"),
        ),
        get_latest_events(claims, "claim_id").select(
            "policy_id",
            one.alias("claim_count"),
            col("fraud_flag").cast("int").alias("fraud_claims"),
            cents("claim_amount").alias("claim_cents"),
        ),
        get_latest_events(bookings, "booking_id").select(
            "policy_id",
            one.alias("booking_count"),
            col("transaction_date").alias("last_transaction"),
        ),
        get_latest_events(risks, "risk_id").select(
            "policy_id", col("risk_score").alias("max_risk_score")
        ),
    ]
    agg_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    agg_exprs += [F.max(name).alias(name) for name in _MAX_COLUMNS]
    policyholder = F.max("customer_id").alias("customer_id")
    policy_totals = union_all(facts).groupBy("policy_id").agg(policyholder, *agg_exprs)
    return (
        get_latest_events(customers, "customer_id")
        .select("customer_id", "name")
        .join(
            policy_totals.groupBy("customer_id").agg(*agg_exprs), "customer_id", "left"
        )
        .fillna(0, list(_SUM_COLUMNS))
    )


def find_same_as_groups(customers: DataFrame) -> DataFrame:
    """Group customers connected by shared emails or phones, using the minimum ID as master ID."""
    contacts = materialize(_get_contacts(customers))
    # Linking customers to a contact's minimum ID yields the same components as linking all pairs.
    edges = lookup_join(
        contacts, _find_shared_contacts(contacts), "contact", "inner"
    ).select(col("customer_id").alias("src"), col("first_holder").alias("dst"))
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("master_id"), count("*").alias("group_size")
    )
    customer_ids = (
        customers.select("customer_id").filter(isnotnull("customer_id")).distinct()
    )
    return customer_ids.join(
        lookup_join(members, groups, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("master_id", "customer_id").alias("master_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def compute_hops_from_fraud(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute each customer's minimum ``hops`` to fraud via shared policies, emails and phones.

    Source nodes are customers who ever held a policy with a claim currently flagged as fraud.
    Customers unreachable from any source are excluded.
    """
    policyholders = policies.select("customer_id", "policy_id").dropna().distinct()
    fraud_policies = (
        get_latest_events(claims, "claim_id")
        .filter("fraud_flag")
        .select("policy_id")
        .distinct()
    )
    sources = lookup_join(
        policyholders, fraud_policies, "policy_id", "left_semi"
    ).select(
        _customer_node("customer_id").alias("node"), col("customer_id").alias("source")
    )
    policy_contacts = policyholders.select(
        "customer_id", _make_node_id("policy", "policy_id").alias("contact")
    )
    contacts = materialize(_get_contacts(customers).unionByName(policy_contacts))

    # A contact shared by two customers becomes a direct edge. One shared by more becomes an
    # intermediate node half a hop from each customer, which avoids generating all pairs.
    is_pair = col("holders") == 2
    edges = lookup_join(
        contacts, _find_shared_contacts(contacts), "contact", "inner"
    ).select(
        _customer_node("customer_id").alias("src"),
        when(is_pair, _customer_node("first_holder"))
        .otherwise(col("contact"))
        .alias("dst"),
        when(is_pair, _EDGES_PER_HOP).otherwise(_EDGES_PER_HOP // 2).alias("length"),
    )
    node_type, node_key = (split("node", ":", 2)[i] for i in (0, 1))
    return (
        nearest_sources(edges, sources)
        .filter(node_type == "customer")
        .select(
            node_key.alias("customer_id"),
            (col("distance") / _EDGES_PER_HOP).cast("int").alias("hops"),
            col("source").alias("nearest_source"),
        )
    )


def _get_contacts(customers: DataFrame) -> DataFrame:
    """Return distinct (customer, contact) pairs for all current and past emails and phones."""
    contact_ids = array(
        _make_node_id("email", clean_email("email")),
        _make_node_id("phone", clean_phone("phone")),
    )
    return (
        customers.select("customer_id", explode(contact_ids).alias("contact"))
        .dropna()
        .distinct()
    )


def _find_shared_contacts(contacts: DataFrame) -> DataFrame:
    agg_exprs = count("*").alias("holders"), F.min("customer_id").alias("first_holder")
    return contacts.groupBy("contact").agg(*agg_exprs).filter(col("holders") > 1)


def _customer_node(customer_id: str) -> Column:
    return _make_node_id("customer", customer_id)


def _make_node_id(node_type: str, node_key: Column | str) -> Column:
    return concat(lit(f"{node_type}:"), node_key)
