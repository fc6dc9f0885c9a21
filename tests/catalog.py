"""Name -> query function, for the tests that compare queries with their reference SQL."""

from newslens.plans import feeds, judgments, reports, streams, words

QUERIES = {
    "archive_top_words": words.archive_top_words,
    "documents_top_words": words.documents_top_words,
    "top_words_unicode": words.top_words_unicode,
    "tokenize_archive": words.tokenize_archive,
    "remove_stopwords_archive": words.remove_stopwords_archive,
    "normalize_archive_tokens": words.normalize_archive_tokens,
    "clean_archive_corpus": words.clean_archive_corpus,
    "stopword_list": words.stopword_list,
    "archive_word_frequencies": words.archive_word_frequencies,
    "normalization_loss_words": words.normalization_loss_words,
    "exact_duplicate_texts_archive": words.exact_duplicate_texts_archive,
    "top_bigrams_archive": words.top_bigrams_archive,
    "tfidf_keywords_archive": words.tfidf_keywords_archive,
    "forum_full_documents": feeds.forum_full_documents,
    "all_feed_documents": feeds.all_feed_documents,
    "dedupe_change_events": feeds.dedupe_change_events,
    "document_lifecycle": feeds.document_lifecycle,
    "hot_documents": feeds.hot_documents,
    "late_events_report": feeds.late_events_report,
    "validate_change_events": feeds.validate_change_events,
    "feed_schema_completeness": feeds.feed_schema_completeness,
    "current_document_sentiment": reports.current_document_sentiment,
    "daily_sentiment_by_feed": reports.daily_sentiment_by_feed,
    "category_sentiment_share": reports.category_sentiment_share,
    "weekly_sentiment_trend_by_category": reports.weekly_sentiment_trend_by_category,
    "sentiment_flips_on_update": reports.sentiment_flips_on_update,
    "most_negative_articles": reports.most_negative_articles,
    "outlet_sentiment_summary": reports.outlet_sentiment_summary,
    "linked_discussion_sentiment": reports.linked_discussion_sentiment,
    "top_words_by_sentiment": reports.top_words_by_sentiment,
    "top_words_per_feed": reports.top_words_per_feed,
    "top_words_per_category": reports.top_words_per_category,
    "stopword_share_per_feed": reports.stopword_share_per_feed,
    "vocabulary_size_per_feed": reports.vocabulary_size_per_feed,
    "truncation_exposure": reports.truncation_exposure,
    "trending_words": reports.trending_words,
    "document_length_quantiles": reports.document_length_quantiles,
    "ingest_lag_quantiles": reports.ingest_lag_quantiles,
    "approx_distinct_words": reports.approx_distinct_words,
    "approx_heavy_hitter_words": reports.approx_heavy_hitter_words,
    "judgment_consensus": judgments.judgment_consensus,
    "annotator_reliability": judgments.annotator_reliability,
    "lexicon_accuracy_vs_judgments": judgments.lexicon_accuracy_vs_judgments,
    "german_lexicon_sentiment_stream": streams.german_lexicon_sentiment_stream,
    "english_news_lexicon_sentiment_stream": streams.english_news_lexicon_sentiment_stream,
    "forum_lexicon_sentiment_stream": streams.forum_lexicon_sentiment_stream,
    "exactly_once_forum_scores": streams.exactly_once_forum_scores,
    "purge_deleted_posts": streams.purge_deleted_posts,
    "forum_current_posts": streams.forum_current_posts,
    "german_current_articles": streams.german_current_articles,
    "english_news_current_articles": streams.english_news_current_articles,
    "current_sentiment_upsert_forum": streams.current_sentiment_upsert_forum,
    "hourly_change_counts_stream": streams.hourly_change_counts_stream,
    "daily_word_counts_stream": streams.daily_word_counts_stream,
    "running_label_counts_stream": streams.running_label_counts_stream,
    "first_seen_urls_stream": streams.first_seen_urls_stream,
    "forum_reactions_within_day": streams.forum_reactions_within_day,
    "judgment_quarantine": judgments.judgment_quarantine,
    "syndicated_texts": reports.syndicated_texts,
    "distinctive_words_per_category": reports.distinctive_words_per_category,
}
