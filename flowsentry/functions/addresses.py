"""Column expressions for IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, when

from flowsentry.functions.verdicts import lookup
from flowsentry.schemas import RATE_COLUMNS, Servers

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

SLOT_BITS = {slot: 1 << position for position, slot in enumerate(RATE_COLUMNS)}


def subnet_of(address: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, e.g. '10.1.2.0/24', or null if it is malformed."""
    subnet = concat(substring_index(address, ".", 3), lit(".0/24"))
    return when(address.rlike(_IPV4), subnet)


def server_bit(address: Column, servers: Servers) -> Column:
    """Return the bit flag of a monitored server, or 0 for any other host.

    This lets ``bit_or`` collect a set of servers into a bitmask without a distinct aggregation.
    """
    bit_by_ip = {server_ip: SLOT_BITS[slot] for server_ip, slot in servers.items()}
    return coalesce(lookup(bit_by_ip, address), lit(0))
