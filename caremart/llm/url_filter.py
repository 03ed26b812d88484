"""Which web pages to take, judged by their address: by rules, and else by how addresses of either kind are spelled."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.store import even_sample

ALLOW, BLOCK = "allow", "block"
#: Prefixes of addresses with their verdict. Each holds for its host and all subdomains; the longest that fits decides.
RULES = [("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW), ("net/es/", BLOCK), ("net/fr/", BLOCK)]

#: Addresses of each verdict that the models are fitted on at most, and their length at most.
TRAINING_URLS, TRAINING_LENGTH = 20_000, 500
#: Characters of context, and how many sightings the guess from a shorter context is worth.
ORDER, PRIOR = 4, 2.0
#: Characters that are scored at once.
CHUNK = 1 << 18
#: Bytes that no address in UTF-8 holds: they stand before and behind it.
START, END = b"\xff" * (ORDER + 1), b"\xfe"


def url_host(url: Column) -> Column:
    """The part behind the first ``://`` up to a slash, question mark or hash, with A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for prefix, decision in sorted(rules, key=lambda r: (len(r[0]), r)):
        domain, slash, start = prefix.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, F.lit(prefix)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


class _Grams:
    """Sequences of 1 to ORDER + 1 characters that end at each place of some pieces of addresses.

    The first ORDER + 1 characters of a piece are context: they precede it in the address or are START.
    """

    def __init__(self, pieces: list[bytes]):
        codes = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint64)
        sizes = np.array(list(map(len, pieces)))
        within = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.owner = np.repeat(np.arange(len(pieces)), sizes)[ORDER:]
        self.whole, self.new = within[ORDER:] >= ORDER, within[ORDER:] > ORDER
        self.packed = [np.zeros(len(codes) - ORDER, np.uint64)]
        for back in range(ORDER + 1):
            character = codes[ORDER - back:len(codes) - back] << np.uint64(8 * back)
            self.packed.append(self.packed[-1] | character)
        del self.packed[0]


@dataclass
class AddressModel:
    """Counts of character sequences in accepted and rejected addresses, and the score from which one is accepted.

    ``grams`` holds the known sequences of each length in order, ``counts`` how often either kind has them.
    """

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    threshold: float = 0.0

    def _ratios(self, grams: _Grams) -> np.ndarray:
        """By character: how much likelier it is in accepted addresses, as the difference of the two log-likelihoods.

        A character's chance after a long context is drawn towards its chance after a shorter one, the more so the
        rarer the context; one never seen leaves the decision to the shorter context.
        """
        context, chance = self.counts[0].sum(axis=0), 1 / 256
        for known, counts, packed in zip(self.grams, self.counts, grams.packed):
            place = np.minimum(np.searchsorted(known, packed), len(known) - 1)
            seen = np.where((known[place] == packed)[:, None], counts[place], 0)
            chance = (seen[1:] + PRIOR * chance) / (context + PRIOR)
            context = seen[:-1]
        return np.diff(np.log(chance), axis=1)[:, 0] * -1

    def scores(self, addresses: list[bytes]) -> np.ndarray:
        """The mean ratio of each address by character, less the threshold."""
        totals = np.zeros(len(addresses))
        held, owners, size = [], [], 0
        for k, address in enumerate(addresses):
            padded = START + address + END
            for at in range(0, len(address) + 1, CHUNK):
                held.append(padded[at:at + CHUNK + len(START)])
                owners.append(k)
                size += len(held[-1])
                if size >= CHUNK:
                    self._add(totals, held, owners)
                    held, owners, size = [], [], 0
        if held:
            self._add(totals, held, owners)
        return totals / (np.array(list(map(len, addresses))) + 1) - self.threshold

    def _add(self, totals: np.ndarray, pieces: list[bytes], owners: list[int]) -> None:
        grams = _Grams(pieces)
        new = grams.new[1:]
        sums = np.bincount(grams.owner[1:][new], self._ratios(grams)[new], len(pieces))
        np.add.at(totals, owners, sums)


def fit_addresses(accepted: list[bytes], rejected: list[bytes]) -> AddressModel | None:
    """Counts sequences in four fifths of the addresses and sets the threshold on the others; None if a kind is missing.

    The threshold lets the fewest held-out addresses go wrong, both kinds weighing the same.
    """
    if not accepted or not rejected:
        return None
    kinds = (accepted, rejected)
    learned = [_Grams([START + a + END for k, a in enumerate(kind) if k % 5 or not k]) for kind in kinds]
    grams, counts = [], []
    for both in zip(*[[packed[kind.whole] for packed in kind.packed] for kind in learned]):
        known = np.unique(np.concatenate(both))
        grams.append(known)
        counts.append(np.stack([np.bincount(np.searchsorted(known, own), minlength=len(known)) for own in both], axis=1))
    model = AddressModel(grams, counts)
    scores = [np.sort(model.scores(kind[5::5] or kind)) for kind in kinds]
    cuts = np.unique(np.concatenate(scores))
    cuts = np.concatenate([cuts[:1] - 1, (cuts[1:] + cuts[:-1]) / 2, cuts[-1:] + 1])
    wrong = np.searchsorted(scores[0], cuts) / len(scores[0]) + 1 - np.searchsorted(scores[1], cuts) / len(scores[1])
    best = np.flatnonzero(wrong == wrong.min())
    model.threshold = float(cuts[best[len(best) // 2]])
    return model


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Each page's ``host``, ``path``, fitting ``rule`` and ``verdict``; where no rule fits, with the ``score`` that decides.

    Models of accepted and rejected addresses learn from an even sample of those that rules decide, TRAINING_URLS of
    either kind at most. An address goes in if its score, the likelihood ratio by character less the calibrated
    threshold, is not negative.

    A null address, one without ``://``, and every address if the rules decide none of one kind, have score 0 and are
    allowed. Repeated rows and null ids are judged each, other columns are ignored, and no pages give no rows.
    """
    rules = RULES if rules is None else rules
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    read = pages.select("page_id", F.col("url").cast("string")).select("page_id", host.alias("host"), path.alias("path"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    read = read.select("*", rule.alias("rule"), decision.alias("decision"))
    address = F.concat("host", "path")
    known = read.where("decision is not null").select("decision", address.alias("address")).where(
        F.length("address") <= TRAINING_LENGTH)
    sample = even_sample(known, "decision", "address", TRAINING_URLS).distinct().collect()
    of = lambda kind: sorted(row.address.encode() for row in sample if row.decision == kind)
    model = fit_addresses(of(ALLOW), of(BLOCK))

    @F.pandas_udf("double")
    def score(addresses: pd.Series) -> pd.Series:
        out, judged = addresses.map(lambda a: 0.0, na_action="ignore").astype(float), addresses.fillna("") != ""
        if model and judged.any():
            out[judged] = model.scores([a.encode() for a in addresses[judged]])
        return out

    read = read.withColumn("score", score(F.when(F.col("rule").isNull(), address)))
    verdict = F.coalesce("decision", F.when(F.col("score") < 0, BLOCK).otherwise(ALLOW))
    return read.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page of the crawl."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
