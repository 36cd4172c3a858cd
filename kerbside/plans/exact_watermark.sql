-- Latest stored sale time.
SELECT MAX("at") AS watermark FROM lake_transactions
