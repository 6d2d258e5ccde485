SELECT attachment_id, make_timestamp(epoch_us(received_at)) AS received_at FROM activity_attachments
