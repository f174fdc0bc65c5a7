"""Training-data preparation for language models: reading and writing web
archives, text extraction, language identification, deduplication, benchmark
decontamination, tokenisation and chat formatting, each as a Spark job."""
