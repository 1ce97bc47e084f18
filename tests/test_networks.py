"""Network blocks over flagged addresses, against Python's own address arithmetic."""

import ipaddress
import random
from collections import Counter

from botsieve.config import DetectionParams
from botsieve.operators.networks import covering_networks, flagged_networks
from botsieve.schema import WEB_REQUESTS
from helpers import request


def collapsed(addresses):
    """{network: (addresses, requests)} of the same rows by ``ipaddress``."""
    counts = Counter()
    for text, n in addresses:
        counts[ipaddress.ip_address(text)] += n
    kinds = [[a for a in counts if a.version == v] for v in (4, 6)]
    return {str(net): (net.num_addresses, sum(n for a, n in counts.items() if a.version == net.version and a in net))
            for kind in kinds for net in ipaddress.collapse_addresses(kind)}


def test_blocks_equal_collapsed_addresses(spark):
    draw = random.Random(4)
    ips = [f"10.0.{draw.randrange(2)}.{draw.randrange(64)}" for _ in range(400)] + ["0.0.0.0", "255.255.255.255", "255.255.255.254"]
    ips += [str(ipaddress.IPv6Address(draw.choice([0, 1 << 127, 0x20010DB8 << 96, (0x20010DB8 << 96) + (5 << 48)]) + draw.randrange(24))) for _ in range(60)]
    ips += ["2001:DB8:0:0:1:0:0:1", "2001:db8::1:0:0:1", "1:0:2:0:0:3:0:0", "1:2:3:4:5:6:7:0", "::", "::ffff", "1::", "0:1:0:1:0:1:0:1", "a:0:0:b:0:0:0:c"]
    ips = sorted(set(ips))
    rows = [(ip, i + 1) for i, ip in enumerate(ips)]
    found = covering_networks(spark.createDataFrame(rows + [("010.0.0.1", 5), ("host", 1), (None, 1)], "ip string, requests long")).collect()
    assert {r.network: (r.addresses, r.requests) for r in found} == collapsed(rows)
    assert len(found) == len({r.network for r in found}) and max(r.addresses for r in found) >= 8


def test_only_flagged_addresses_are_blocked(spark):
    rows = [request(ip, t) for ip, times in [("10.0.0.2", [5, 6, 7, 900]), ("10.0.0.3", [11, 12, 13]), ("10.0.0.1", [8, 9, 10]), ("x", [1, 1, 1])] for t in times]
    found = flagged_networks(spark.createDataFrame(rows + [request("10.0.0.1", -1)], WEB_REQUESTS), DetectionParams(threshold=3)).collect()
    assert [tuple(r) for r in found] == [("10.0.0.2/31", 2, 7)]
    assert flagged_networks(spark.createDataFrame([], WEB_REQUESTS)).collect() == []
