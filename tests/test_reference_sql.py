"""Every job with a reference query returns exactly the reference rows on the small and odd tables."""

import pytest

from compare import assert_same_rows, data_dir
from spamsift.plans import corpus_jobs as cj
from spamsift.plans import corpus_sql as cs
from spamsift.plans import feature_jobs as fj
from spamsift.plans import hashing_sql as hs
from spamsift.plans import inbound_jobs as ij
from spamsift.plans import inbound_sql as iq
from spamsift.plans import model_jobs as mj
from spamsift.plans import model_sql as ms
from spamsift.plans import requests as rq
from spamsift.plans import requests_sql as rs
from spamsift.plans import review_jobs as rj
from spamsift.plans import search_jobs as sj

CASES = [
    (cj.prepare_corpus, cs.CLEAN_CORPUS_SQL),
    (cj.upsert_corpus_increment, cs.CLEAN_CORPUS_SQL),
    (cj.quarantine_malformed_lines, cs.QUARANTINED_LINES_SQL),
    (cj.parse_labeled_lines, cs.PARSED_LINES_SQL),
    (cj.normalize_text, cs.NORMALIZED_TEXT_SQL),
    (cj.encode_label, cs.LABEL_CODES_SQL),
    (cj.tokenize, cs.MESSAGE_PIECES_SQL),
    (cj.clean_tokens, cs.CLEANED_TOKENS_SQL),
    (cj.remove_stop_words, cs.KEPT_TOKENS_SQL),
    (cj.label_counts_by_day, cs.LABEL_COUNTS_BY_DAY_SQL),
    (cj.sender_label_counts, cs.SENDER_LABEL_COUNTS_SQL),
    (cj.sender_spam_rate_by_day, cs.SENDER_SPAM_RATE_BY_DAY_SQL),
    (cj.conflicting_labels, cs.CONFLICTING_LABELS_SQL),
    (cj.token_profile_by_label, cs.TOKEN_PROFILE_SQL),
    (cj.validate_landed_files, cs.DELIVERY_REPORT_SQL),
    (cj.scan_text_lines, cs.DELIVERY_LINES_SQL),
    (fj.term_statistics, ms.TERM_STATISTICS_SQL),
    (fj.train_test_split, ms.HOLDOUT_SPLIT_SQL),
    (fj.fit_vocabulary, ms.COUNT_VOCABULARY_SQL),
    (fj.vocabulary_by_min_doc_freq, ms.RANKED_VOCABULARIES_SQL),
    (fj.count_features, ms.COUNT_FEATURES_SQL),
    (mj.naive_bayes_fit, ms.NAIVE_BAYES_WEIGHTS_SQL),
    (mj.naive_bayes_predict, ms.NAIVE_BAYES_PREDICTIONS_SQL),
    (mj.accuracy, ms.HOLDOUT_ACCURACY_SQL),
    (mj.holdout_confusion_counts, ms.CONFUSION_COUNTS_SQL),
    (mj.holdout_duplicate_leakage, ms.DUPLICATE_LEAKAGE_SQL),
    (mj.holdout_seed_stability, ms.SEED_ACCURACY_SQL),
    (mj.score_inbound_messages, ms.INBOUND_SCORES_SQL),
    (mj.inbound_spam_share_by_sender, ms.INBOUND_SPAM_BY_SENDER_SQL),
    (mj.inbound_spam_share_by_channel_day, ms.INBOUND_SPAM_BY_CHANNEL_DAY_SQL),
    (ij.choose_messages_to_label, iq.TEXTS_TO_LABEL_SQL),
    (ij.track_spam_campaigns, iq.SPAM_CAMPAIGNS_SQL),
    (rj.learning_curve, iq.LEARNING_CURVE_SQL),
    (sj.sweep_naive_bayes, ms.SMOOTHING_SWEEP_TRIALS_SQL),
    (sj.sweep_count_vectorizer, ms.COUNT_SWEEP_TRIALS_SQL),
    (sj.search_counts_naive_bayes, ms.COUNT_NAIVE_BAYES_TRIALS_SQL),
    (sj.best_trial, ms.BEST_COUNT_TRIAL_SQL),
    (sj.best_trial_per_featurizer, ms.BEST_PER_COUNT_SETTING_SQL),
    (sj.trial_leaderboard_top10, ms.TOP10_COUNT_TRIALS_SQL),
    (sj.search_counts_naive_bayes_train_fit, ms.TRAIN_FIT_COUNT_TRIALS_SQL),
    (sj.sweep_naive_bayes_bernoulli, ms.BERNOULLI_SWEEP_TRIALS_SQL),
    (sj.refit_best_and_export_weights, ms.WINNER_WEIGHTS_SQL),
    (sj.trial_report, ms.SEARCH_LOG_SQL),
    (fj.hashing_tf, hs.HASHED_COUNTS_SQL),
    (fj.hash_bucket_collisions, hs.BUCKET_COLLISIONS_SQL),
    (fj.idf_by_width, hs.BUCKET_DF_BY_WIDTH_SQL),
    (fj.idf_weights, hs.IDF_850_10_SQL),
    (fj.tfidf_features, hs.TFIDF_850_10_SQL),
    (sj.sweep_hashing_tf, hs.TFIDF_SWEEP_TRIALS_SQL),
    (sj.search_tfidf_naive_bayes, hs.TFIDF_NAIVE_BAYES_TRIALS_SQL),
    (sj.search_tfidf_naive_bayes_train_fit, hs.TRAIN_FIT_TFIDF_TRIALS_SQL),
    (rq.expand_search_requests, rs.EXPANDED_REQUESTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)
