global_active_power, voltage, sub_metering_1, sub_metering_2, sub_metering_3
