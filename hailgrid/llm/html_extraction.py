"""Extract the main text of web pages, using a suffix array to detect per-host boilerplate.

The pages in a shard are concatenated into one token stream, where each token is a word hashed with
its host and tag path. In the stream's suffix array, suffixes that share a long prefix form an
interval, which gives the number of pages containing that substring. These counts are summed across
shards, so they cover all of a host's pages regardless of its size. Blocks covered by repeated
substrings are treated as boilerplate, and unique spans are kept.

Repetition alone cannot detect user comments or the menu of a single-page host, and it would remove
an article that was published twice. Where a block has semantic markup, its region therefore
determines how much repetition is required to remove it.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from hailgrid.llm.arrays import (
    counts_to_offsets,
    window_coverage_mask,
    from_lists,
    counts_to_parent_indices,
    concat_ranges,
    segment_sums,
    seen_before,
    to_lists,
)
from hailgrid.llm.frames import map_texts, unwrap_documents
from hailgrid.llm.html_blocks import Block, Region, extract_text_blocks
from hailgrid.llm.shards import SHARD_BYTES, Shards, representative_row_mask
from hailgrid.llm.tallies import GlobalCounts, KeyBatch
from hailgrid.llm.words import Words, mix_hash, window_hashes

_BLOCK_METADATA_FIELDS = Block._fields[1:]
# Midpoint between the relative uniqueness of the body (1.0) and text on twice as many pages (0.5).
_MIN_UNIQUENESS = 0.75
_RESULT_COLUMNS = ("text", "n_blocks", "n_repeated_blocks", "n_kept_blocks")
# Keys without a check hash can be overcounted, so a group's size is the minimum of this many keys.
_SIZE_KEYS = 4


@dataclass(frozen=True)
class TemplateLimits:
    """Thresholds for boilerplate detection.

    A substring of ``min_tokens`` words is *repeated* if it occurs on at least two pages of a host.
    It is *site-wide* if it occurs on at least ``site_pages`` pages and a ``site_share`` fraction of
    the pages in a host, one of its templates (pages with similar markup around the body) or one of
    its sections (pages under the same top-level URL directory).
    A unique block of at least ``lead_words`` words before the body is treated as a lead paragraph.
    A container with the body's tag path and that many unique words is treated as part of the body.
    """

    min_tokens: int = 8
    site_pages: int = 5
    site_share: float = 0.8
    lead_words: int = 40


def extract_main_text(
    pages: DataFrame,
    limits: TemplateLimits = TemplateLimits(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``. Also requires ``page_id`` and ``url``.

    A page's body is its article or main region if the markup declares one. Otherwise it is inferred
    as the container with the most text not repeated on the host, extended to containers with the
    same tag path and enough unique text. Site-wide blocks are removed from the body, and all
    repeated blocks are removed from containers nested in an inferred body or between its parts,
    unless almost nothing would remain, as with a duplicated page. A title and long unique blocks
    before an inferred body are also kept. Content after the body is dropped, as is anything marked
    up as a menu, advert, comment or similar. Blocks are joined with a space.
    Also adds ``n_blocks``, ``n_repeated_blocks`` and ``n_kept_blocks``.

    Null or empty HTML yields empty text. A page whose URL has no host is not compared with others.
    Rows with the same id and HTML count as one page; otherwise ids may be null or non-unique.
    """
    passthrough = pages.drop("html", *_RESULT_COLUMNS)
    page_key = xxhash64("page_id", "html")
    wrapped = pages.select(
        page_key.alias("doc_id"),
        col("html").cast("string").alias("text"),
        xxhash64(coalesce(_url_host(col("url")), page_key.cast("string"))).alias(
            "host"
        ),
        xxhash64(_url_section(col("url"))).alias("section"),
        struct(passthrough["*"]).alias("row"),
    )
    schema = ", ".join(
        ["blocks BINARY", *(f"{name} ARRAY<INT>" for name in _BLOCK_METADATA_FIELDS)]
    )
    raw_shards = Shards.deal(wrapped, shard_bytes)
    shards = Shards(
        map_texts(raw_shards.rows, _parse_pages, schema).drop("doc_id", "text"),
        raw_shards.count,
    )
    build_stream = partial(_TokenStream, width=limits.min_tokens)
    shards = shards.counting(lambda table: build_stream(table).anchor_keys())
    shards = shards.counting(
        lambda table, anchors: _SuffixIndex(build_stream(table), anchors, limits).keys()
    )
    extracted = shards.annotate(
        partial(_extract_shard, limits),
        "text STRING, n_blocks LONG, n_repeated_blocks LONG, n_kept_blocks LONG",
    )
    return unwrap_documents(extracted, passthrough, _RESULT_COLUMNS)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's rank, comparing only the first ``depth`` tokens.

    Prefix doubling stops at that depth, since any longer repeat is a chain of repeats that long.
    """
    ranks = np.unique(tokens, return_inverse=True)[1]
    prefix_len = 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        rank_pairs = ranks * (len(tokens) + 1)
        rank_pairs[:-step] += ranks[step:] + 1
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_len = prefix_len + step
    return np.argsort(ranks), ranks


def _url_host(url: Column) -> Column:
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return nullif(regexp_extract(lower(url.cast("string")), pattern, 1), lit(""))


def _url_section(url: Column) -> Column:
    return regexp_extract(url.cast("string"), r"^[^/?#]*//[^/?#]*/([^/?#]*)/", 1)


def _parse_pages(pages: pa.Array) -> Mapping:
    """Parse pages into blocks. Text uses zlib, which is more compact than shuffle compression."""
    parsed = [list(extract_text_blocks(page or "")) for page in pages.to_pylist()]
    offsets = counts_to_offsets([*map(len, parsed)])
    metadata = np.array(
        [value for page in parsed for block in page for value in block[1:]], np.int32
    )
    texts = ("\n".join(block.text for block in page) for page in parsed)
    return {
        "blocks": [zlib.compress(text.encode(), level=1) for text in texts],
        **{
            name: to_lists(metadata[i :: len(_BLOCK_METADATA_FIELDS)], offsets)
            for i, name in enumerate(_BLOCK_METADATA_FIELDS)
        },
    }


class _TokenStream:
    """The tokens of a shard's pages, and the *anchor* (minimizer) of each ``width``-token substring.

    The anchor is the half-width window with the smallest hash. Every page containing a substring
    also contains its anchor, so a substring whose anchor occurs on only one page is unique. Adjacent
    substrings usually share an anchor, which makes anchors much cheaper to count than substrings.
    """

    def __init__(self, table: pa.Table, width: int):
        self.width = width
        pages = (
            zlib.decompress(page).splitlines() for page in table["blocks"].to_pylist()
        )
        self.texts = pa.array([block for page in pages for block in page], pa.string())
        self.regions, self.page_bounds = from_lists(table["region"])
        self.words = Words(self.texts)
        self.pages = counts_to_parent_indices(np.diff(self.page_bounds))
        self.counted = representative_row_mask(table)
        self._table = table
        self._hosts = table["host"].to_numpy().view(np.uint64)
        context_hashes = mix_hash(self._hosts[self.pages], from_lists(table["path"])[0])
        self.tokens = mix_hash(self.words.hashes, context_hashes[self.words.owners])

        word_offsets = self.words.bounds[self.page_bounds]
        n_substrings = np.maximum(np.diff(word_offsets) - width + 1, 0)
        self.starts = concat_ranges(word_offsets[:-1], n_substrings)
        page_indices = counts_to_parent_indices(n_substrings)
        half_hashes = window_hashes(self.tokens, width - width // 2)
        anchors = reduce(
            np.minimum, (half_hashes[i:][self.starts] for i in range(width // 2 + 1))
        )
        self._changes = np.ones(len(anchors), bool)
        self._changes[1:] = (anchors[1:] != anchors[:-1]) | (
            page_indices[1:] != page_indices[:-1]
        )
        self._anchors, self._anchor_pages = (
            mix_hash(anchors[self._changes]),
            page_indices[self._changes],
        )
        self.groups = self._groups()

    def anchor_keys(self) -> KeyBatch:
        """Return the keys for counting pages per group and per anchor."""
        size_keys = np.concatenate(
            [mix_hash(self.groups, seed) for seed in range(_SIZE_KEYS)]
        )
        is_first = ~seen_before(mix_hash(self._anchors, self._anchor_pages))
        weights = [
            *[self.counted] * len(size_keys),
            self.counted[self._anchor_pages] & is_first,
        ]
        return KeyBatch(
            np.append(size_keys, self._anchors), weights=np.concatenate(weights)
        )

    def totals(self, anchors: GlobalCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return group sizes and an upper bound on the page count of each token's substring."""
        totals = anchors.of(self.anchor_keys().hashes)
        group_sizes, anchor_counts = np.split(totals, [_SIZE_KEYS * self.groups.size])
        max_page_counts = np.zeros(len(self.tokens), np.int64)
        max_page_counts[self.starts] = anchor_counts[np.cumsum(self._changes) - 1]
        return (
            group_sizes.reshape(_SIZE_KEYS, *self.groups.shape).min(axis=0),
            max_page_counts,
        )

    def _groups(self) -> np.ndarray:
        """Return each page's host, template and section hashes as a three-row array.

        A template is the set of tag paths of a page's boilerplate and containers. Markup inside a
        declared body varies by article, so only the container of its first block is included.
        """
        paths, container_paths = (
            from_lists(self._table[name])[0] for name in ("path", "box_path")
        )
        path_hashes = mix_hash(
            np.where(self.regions == Region.FURNITURE, paths, container_paths).astype(
                "u8"
            ),
            1,
        )
        body_indices = np.flatnonzero(
            np.isin(self.regions, [Region.MAIN, Region.ARTICLE])
        )
        path_hashes[body_indices[seen_before(self.pages[body_indices])]] = 0
        path_hashes[seen_before(mix_hash(path_hashes, self.pages))] = 0
        templates = segment_sums(path_hashes, self.page_bounds)
        sections = self._table["section"].to_numpy()
        return np.stack(
            [
                self._hosts,
                mix_hash(self._hosts, templates),
                mix_hash(self._hosts, sections),
            ]
        )

    def blocks_covered(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks more than half covered by the substrings at ``starts``."""
        is_covered = window_coverage_mask(starts, self.width, len(self.words))
        return 2 * segment_sums(is_covered, self.words.bounds) > self.words.counts


class _SuffixIndex:
    """Suffix array ``starts`` and intervals for the candidate suffixes that need to be counted.

    A suffix is pruned if its anchor proves it unique, or if it only overlaps blocks that are
    classified by their markup and already known to be mostly unique.
    """

    def __init__(
        self, stream: _TokenStream, anchors: GlobalCounts, limits: TemplateLimits
    ):
        self._stream = stream
        group_sizes, max_page_counts = stream.totals(anchors)
        needs_count = stream.blocks_covered(np.flatnonzero(max_page_counts > 1))
        needs_count |= stream.regions == Region.UNMARKED
        overlap_starts = (
            np.flatnonzero(needs_count[stream.words.owners]) - stream.width + 1
        )
        is_candidate = (max_page_counts > 1) & window_coverage_mask(
            overlap_starts, stream.width, len(max_page_counts)
        )
        token_indices = np.flatnonzero(
            window_coverage_mask(
                np.flatnonzero(is_candidate), stream.width, len(is_candidate)
            )
        )
        self._tokens = stream.tokens[token_indices]
        order, ranks = suffix_array(self._tokens, stream.width)
        order = order[is_candidate[token_indices[order]]]
        self.starts = token_indices[order]
        interval_starts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        self._firsts = order[interval_starts]
        self._bounds = np.append(interval_starts, len(order))
        self._intervals = counts_to_parent_indices(np.diff(self._bounds))
        self._pages = stream.pages[stream.words.owners[self.starts]]
        self._enough = np.maximum(limits.site_pages, limits.site_share * group_sizes)[
            :, self._pages
        ]
        self._common = np.nonzero(max_page_counts[self.starts] >= self._enough)

    def keys(self) -> KeyBatch:
        """Return one key per interval, then one per (suffix, group) pair that may be site-wide."""
        is_counted, pages, (groups, candidates) = (
            self._stream.counted,
            self._pages,
            self._common,
        )
        is_new_page = is_counted[pages] & ~seen_before(
            self._intervals * len(is_counted) + pages
        )

        def hash_keys(seed: int) -> np.ndarray:
            hashes = window_hashes(self._tokens, self._stream.width, seed)[self._firsts]
            group_hashes = mix_hash(
                self._stream.groups[groups, pages[candidates]], groups
            )
            return np.append(
                hashes, mix_hash(hashes[self._intervals[candidates]], group_hashes)
            )

        weights = np.append(
            segment_sums(is_new_page, self._bounds), is_new_page[candidates]
        )
        return KeyBatch(hash_keys(0), hash_keys(1), weights)

    def judge(self, counts: GlobalCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's page count within its host, and the indices of site-wide suffixes."""
        host_counts, group_counts = np.split(
            counts.of(self.keys().hashes), [len(self._firsts)]
        )
        site_wide_indices = self._common[1][group_counts >= self._enough[self._common]]
        return np.maximum(host_counts[self._intervals], 1), site_wide_indices


def _extract_shard(
    limits: TemplateLimits, table: pa.Table, anchors: GlobalCounts, counts: GlobalCounts
) -> Mapping:
    stream = _TokenStream(table, limits.min_tokens)
    suffixes = _SuffixIndex(stream, anchors, limits)
    page_counts, site_wide_indices = suffixes.judge(counts)
    repeated = stream.blocks_covered(suffixes.starts[page_counts > 1])
    site_wide = stream.blocks_covered(suffixes.starts[site_wide_indices])
    # A block's uniqueness is the mean of 1 / page count over its substrings.
    block_indices = stream.words.owners
    shared_weights = np.bincount(
        block_indices[suffixes.starts], 1 - 1 / page_counts, len(stream.texts)
    )
    n_substrings = np.maximum(
        np.bincount(block_indices[stream.starts], minlength=len(stream.texts)), 1
    )
    uniqueness = 1 - shared_weights / n_substrings

    containers = np.stack([from_lists(table[name])[0] for name in ("box", "outer_box")])
    paths = np.stack(
        [from_lists(table[name])[0] for name in ("box_path", "outer_box_path")]
    )
    is_long = (stream.regions == Region.UNMARKED) & (
        stream.words.counts >= limits.lead_words
    )
    is_lead_candidate = (is_long | (stream.regions == Region.TITLE)) & ~repeated
    locate_body = partial(_locate_body_blocks, part_words=limits.lead_words)
    keep_mask = np.zeros(len(stream.texts), bool)
    for page in map(slice, stream.page_bounds[:-1], stream.page_bounds[1:]):
        regions = stream.regions[page]
        word_counts = stream.words.counts[page]
        preceding, direct, nested = locate_body(
            regions,
            containers[:, page],
            paths[:, page],
            word_counts,
            uniqueness[page],
            repeated[page],
        )
        body = direct | nested
        unique = (direct & ~site_wide[page]) | (nested & ~repeated[page])
        is_duplicate = 10 * word_counts[unique].sum() < word_counts[body].sum()
        keep_mask[page] = (body if is_duplicate else unique) | (
            preceding & is_lead_candidate[page]
        )
    n_kept = segment_sums(keep_mask, stream.page_bounds)
    return {
        "text": pc.binary_join(
            to_lists(stream.texts.filter(keep_mask), counts_to_offsets(n_kept)), " "
        ),
        "n_blocks": np.diff(stream.page_bounds),
        "n_repeated_blocks": segment_sums(repeated, stream.page_bounds),
        "n_kept_blocks": n_kept,
    }


def _locate_body_blocks(
    regions: np.ndarray,
    boxes: np.ndarray,
    paths: np.ndarray,
    sizes: np.ndarray,
    ownership: np.ndarray,
    repeated: np.ndarray,
    part_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the blocks before an inferred body, directly in the body, and nested in it.

    Each block is scored as its word count times its uniqueness (``ownership``), and adds its full
    score to its container and half to the parent container. Other parts of the body are identified
    by text that is unique or, in a republished article, as rare as the top-scoring container's.
    """
    empty_mask = np.zeros(len(regions), bool)
    unmarked = regions == Region.UNMARKED
    for body_region in (Region.ARTICLE, Region.MAIN):
        if (regions == body_region).any():
            return empty_mask, regions == body_region, empty_mask
    if not unmarked.any():
        return empty_mask, regions == Region.TITLE, empty_mask
    container_ids = np.unique(boxes, return_inverse=True)[1].reshape(boxes.shape)
    scores = np.outer([1, 0.5], sizes * ownership * unmarked)
    in_top_container = (
        container_ids == np.bincount(container_ids.ravel(), scores.ravel()).argmax()
    )
    top_block = (scores[0] * in_top_container.any(axis=0)).argmax()
    is_content = unmarked & (
        ~repeated | (ownership >= _MIN_UNIQUENESS * ownership[top_block])
    )
    content_words = np.bincount(container_ids.ravel(), np.tile(sizes * is_content, 2))[
        container_ids
    ]
    in_body = in_top_container | (
        (paths == paths[in_top_container][0]) & (content_words >= part_words)
    )
    first, last = np.flatnonzero(in_body.any(axis=0))[[0, -1]]
    block_indices = np.arange(len(regions))
    nested = (first <= block_indices) & (block_indices <= last) & ~in_body[0]
    nested &= unmarked | (regions == Region.TITLE)
    return block_indices < first, in_body[0] & (regions <= Region.TITLE), nested
