"""The insurer's model: six event topics, their vault tables and the reporting star."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

from tidevault.operators.frames import schema_of
from tidevault.plans.specs import (
    Dimension,
    DimensionKey,
    Entity,
    Fact,
    Grain,
    Hub,
    Link,
    Model,
    Reference,
    Satellite,
    Topic,
)

_EVENT_SCHEMA = schema_of(
    event_id=StringType(), event_timestamp=TimestampType(), event_type=StringType()
)


def event_topic(
    topic: str, hub: Hub, attributes: StructType, refers_to: tuple[Hub, ...] = ()
) -> Topic:
    """Declare a topic in the house style of the insurer's producers.

    An event holds the entity's id, its references, its attributes and three event fields. It
    feeds one satellite and, if it has references, one link.
    """
    ids: dict[str, DataType] = {
        each.business_key: StringType() for each in (hub, *refers_to)
    }
    satellite = Satellite(hub, (*attributes.names, "event_type", "event_id"))
    links = (Link(hub, tuple(map(Reference, refers_to))),) if refers_to else ()
    schema = StructType(
        schema_of(**ids).fields + attributes.fields + _EVENT_SCHEMA.fields
    )
    return Topic(topic, schema, Entity(hub, (satellite,), links))


HUB_AGENT = Hub("agent", "agent_id")
HUB_BOOKING = Hub("booking", "booking_id")
HUB_CLAIM = Hub("claim", "claim_id")
HUB_CUSTOMER = Hub("customer", "customer_id")
HUB_POLICY = Hub("policy", "policy_id")
HUB_RISK = Hub("risk", "risk_id")

# The producers' payloads. Attributes are hashed in this order, so it must not change.
AGENTS = event_topic(
    "agents",
    HUB_AGENT,
    schema_of(name=StringType(), region=StringType(), experience_years=IntegerType()),
)
BOOKINGS = event_topic(
    "booking_line",
    HUB_BOOKING,
    schema_of(
        transaction_type=StringType(),
        amount=DoubleType(),
        currency=StringType(),
        transaction_date=TimestampType(),
    ),
    refers_to=(HUB_POLICY,),
)
CLAIMS = event_topic(
    "claims",
    HUB_CLAIM,
    schema_of(
        claim_amount=DoubleType(),
        claim_date=DateType(),
        claim_status=StringType(),
        fraud_flag=BooleanType(),
    ),
    refers_to=(HUB_POLICY,),
)
CUSTOMERS = event_topic(
    "customers",
    HUB_CUSTOMER,
    schema_of(
        name=StringType(), email=StringType(), phone=StringType(), address=StringType()
    ),
)
POLICIES = event_topic(
    "policies",
    HUB_POLICY,
    schema_of(
        policy_type=StringType(),
        premium_amount=DoubleType(),
        start_date=DateType(),
        end_date=DateType(),
        status=StringType(),
    ),
    refers_to=(HUB_CUSTOMER, HUB_AGENT),
)
RISKS = event_topic(
    "risk_assessment",
    HUB_RISK,
    schema_of(
        risk_score=DoubleType(), risk_category=StringType(), assessment_date=DateType()
    ),
    refers_to=(HUB_POLICY,),
)
TOPICS = (AGENTS, BOOKINGS, CLAIMS, CUSTOMERS, POLICIES, RISKS)

_, SAT_AGENT = AGENTS.entity.tables
_, SAT_BOOKING, LINK_BOOKING = BOOKINGS.entity.tables
_, SAT_CLAIM, LINK_CLAIM = CLAIMS.entity.tables
_, SAT_CUSTOMER = CUSTOMERS.entity.tables
_, SAT_POLICY, LINK_POLICY = POLICIES.entity.tables
_, SAT_RISK, LINK_RISK = RISKS.entity.tables

DIM_CUSTOMER = Dimension(
    "dim_customer", SAT_CUSTOMER, ("name", "email", "phone", "address")
)
DIM_AGENT = Dimension("dim_agent", SAT_AGENT, ("name", "region", "experience_years"))
DIM_POLICY = Dimension(
    "dim_policy",
    SAT_POLICY,
    ("policy_type", "premium_amount", "start_date", "end_date", "status"),
)

_PARTY_DIMENSION_KEYS = (
    DimensionKey(LINK_POLICY, DIM_CUSTOMER),
    DimensionKey(LINK_POLICY, DIM_AGENT),
)
FACT_CLAIMS = Fact(
    "fact_claims",
    SAT_CLAIM,
    ("claim_amount",),
    (DimensionKey(LINK_CLAIM, DIM_POLICY),),
    Grain.PER_COMBINATION,
)
FACT_POLICIES = Fact(
    "fact_policies",
    SAT_POLICY,
    ("premium_amount",),
    _PARTY_DIMENSION_KEYS,
    Grain.PER_DIMENSION,
)
FACT_BOOKINGS = Fact(
    "fact_bookings",
    SAT_BOOKING,
    ("amount",),
    (DimensionKey(LINK_BOOKING, DIM_POLICY),),
    Grain.PER_COMBINATION,
)

MODEL = Model(
    topics=TOPICS,
    dimensions=(DIM_CUSTOMER, DIM_AGENT, DIM_POLICY),
    facts=(FACT_CLAIMS, FACT_POLICIES, FACT_BOOKINGS),
)

# Additions that a deployment can opt into with ``MODEL.extended``.
PAYMENTS = event_topic(
    "payments",
    Hub("payment", "payment_id"),
    schema_of(
        amount=DoubleType(),
        currency=StringType(),
        payment_date=DateType(),
        status=StringType(),
    ),
    refers_to=(HUB_POLICY,),
)
UNMODELLED_PAYMENTS = Topic(PAYMENTS.name, PAYMENTS.schema)
FACT_RISKS = Fact(
    "fact_risks",
    SAT_RISK,
    ("risk_score", "risk_category", "assessment_date"),
    (DimensionKey(LINK_RISK, DIM_POLICY),),
    Grain.PER_COMBINATION,
)
FACT_CLAIMS_PER_LINK = replace(FACT_CLAIMS, grain=Grain.PER_LINK)
FACT_POLICIES_PER_LINK = Fact(
    "fact_policies_per_link", SAT_POLICY, ("premium_amount",), _PARTY_DIMENSION_KEYS
)
SAT_POLICY_PARTIES = Satellite(
    HUB_POLICY,
    ("premium_amount", "customer_id", "agent_id"),
    table="sat_policy_parties",
)
FACT_POLICIES_CURRENT = Fact(
    "fact_policies_current",
    SAT_POLICY_PARTIES,
    ("premium_amount",),
    _PARTY_DIMENSION_KEYS,
    Grain.CURRENT,
)

# Policies with a second satellite, for their cover alone, and a second link, to their agent alone.
SAT_POLICY_COVER = Satellite(
    HUB_POLICY, ("start_date", "end_date", "status"), table="sat_policy_cover"
)
LINK_POLICY_AGENT = Link(HUB_POLICY, (Reference(HUB_AGENT),))
POLICIES_WITH_COVER = replace(
    POLICIES,
    entity=Entity(
        HUB_POLICY, (SAT_POLICY, SAT_POLICY_COVER), (LINK_POLICY, LINK_POLICY_AGENT)
    ),
)

# The next version of the booking schema, which drops the type and gains the sales channel.
SAT_BOOKING_WITH_CHANNEL = Satellite(
    HUB_BOOKING,
    ("amount", "currency", "transaction_date", "channel", "event_type", "event_id"),
    table="sat_booking_v2",
)
BOOKINGS_WITH_CHANNEL = Topic(
    BOOKINGS.name,
    StructType(
        [field for field in BOOKINGS.schema if field.name != "transaction_type"]
        + schema_of(channel=StringType()).fields
    ),
    Entity(HUB_BOOKING, (SAT_BOOKING_WITH_CHANNEL,), (LINK_BOOKING,)),
)
