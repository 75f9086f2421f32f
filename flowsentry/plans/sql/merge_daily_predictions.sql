SELECT flow_time, src_ip, dst_ip, flow_label, prediction, write_id, written_at FROM kept
