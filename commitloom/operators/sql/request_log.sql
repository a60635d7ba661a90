SELECT DISTINCT *, floor(epoch_us(ts) / 1000)::BIGINT AS ms FROM requests
