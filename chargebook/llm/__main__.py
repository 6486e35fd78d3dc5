"""CLI entry point for the corpus jobs."""

from chargebook.cli import main
from chargebook.llm.byte_pairs import byte_pair_round_trip
from chargebook.llm.decontamination import contaminated_documents
from chargebook.llm.exact_dedup import exact_duplicates
from chargebook.llm.fixity import audit_replicas, build_tree, compare_trees
from chargebook.llm.language import document_languages
from chargebook.llm.packing import pack_documents
from chargebook.llm.personal_data import personal_data_report
from chargebook.llm.prefix_trie import conversation_trie
from chargebook.llm.quality import document_quality
from chargebook.llm.sequences import training_sequences, write_training_sequences
from chargebook.llm.simhash import near_duplicates
from chargebook.llm.token_files import tokenize_documents
from chargebook.llm.toxicity import document_toxicity
from chargebook.llm.trie_files import store_conversation_trie
from chargebook.llm.whitening import whitened_embeddings

COMMANDS = (
    audit_replicas,
    build_tree,
    compare_trees,
    document_languages,
    document_quality,
    document_toxicity,
    personal_data_report,
    exact_duplicates,
    near_duplicates,
    contaminated_documents,
    tokenize_documents,
    pack_documents,
    training_sequences,
    write_training_sequences,
    byte_pair_round_trip,
    whitened_embeddings,
    conversation_trie,
    store_conversation_trie,
)

if __name__ == "__main__":
    main(commands=COMMANDS)
