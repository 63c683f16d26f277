-- A new consumer (no saved position) reads every record unchanged.
SELECT seq, log_partition, key, value, log_time FROM commit_log
