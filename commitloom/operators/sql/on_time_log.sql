SELECT * FROM ({{arrivals}}) WHERE lateness_ms <= 20000
