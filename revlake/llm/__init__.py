"""Operators that prepare text for training language models. Nothing else in the library depends on them."""

from revlake.llm.chat import ChatTemplate, render, rotate_perspectives
from revlake.llm.decontamination import drop_contaminated, find_contamination
from revlake.llm.embedding_dedup import VectorGroups, near_duplicate_vectors
from revlake.llm.hard_negatives import mine_hard_negatives
from revlake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from revlake.llm.lm_scoring import cross_entropy_difference
from revlake.llm.mixing import poisson_mix, source_rates
from revlake.llm.neighbours import ForestIndex
from revlake.llm.prefix_trie import PrefixTrie, turn_sequences
from revlake.llm.quality import QualityClassifier
from revlake.llm.token_counts import count_tokens
from revlake.llm.url_filter import filter_urls
from revlake.llm.warc import WarcArchive

__all__ = [
    "ChatTemplate",
    "ForestIndex",
    "PrefixTrie",
    "QualityClassifier",
    "VectorGroups",
    "WarcArchive",
    "count_tokens",
    "cross_entropy_difference",
    "drop_contaminated",
    "drop_near_duplicates",
    "filter_urls",
    "find_contamination",
    "jaccard_components",
    "mine_hard_negatives",
    "near_duplicate_vectors",
    "poisson_mix",
    "render",
    "rotate_perspectives",
    "source_rates",
    "turn_sequences",
]
